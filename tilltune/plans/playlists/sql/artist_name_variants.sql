SELECT *, row_number() OVER (artist ORDER BY credits DESC, last_seen_at DESC, name) = 1 AS is_preferred
FROM (
    SELECT artist_id, artist_name AS name, count(*) AS credits, max(fetched_at) AS last_seen_at
    FROM document_credits
    WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY ALL
)
WINDOW artist AS (PARTITION BY artist_id)
QUALIFY count(*) OVER artist > 1
