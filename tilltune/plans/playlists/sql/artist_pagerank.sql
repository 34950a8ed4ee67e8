WITH RECURSIVE nodes AS (
    SELECT artist_a AS artist_id, count(*) AS collaborators, sum(tracks) AS strength, count(*) OVER () AS total
    FROM linked_artists
    GROUP BY artist_a
), scores(step, artist_id, score) AS (
    SELECT 0, artist_id, 1 / total FROM nodes
    UNION ALL
    SELECT step + 1, artist_b, 0.15::DOUBLE / total + 0.85::DOUBLE * sum(score * tracks / strength)
    FROM scores JOIN nodes USING (artist_id) JOIN linked_artists ON artist_a = artist_id
    WHERE step < 20
    GROUP BY step, artist_b, total
)
SELECT artist_id, collaborators, score FROM scores JOIN nodes USING (artist_id) WHERE step = 20
