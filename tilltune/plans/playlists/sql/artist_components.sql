WITH RECURSIVE reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM document_credits WHERE artist_id IS NOT NULL
    UNION
    SELECT artist_b, other FROM reached JOIN linked_artists ON artist_a = artist_id WHERE other < artist_b
)
SELECT artist_id, min(other) AS component_id, count(*) OVER (PARTITION BY min(other)) AS component_size
FROM reached
GROUP BY artist_id
