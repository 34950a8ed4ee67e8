WITH fetched AS (
    SELECT crawl_id, id, snapshot_id, coalesce(len(tracks.items), 0) AS fetched_tracks
    FROM playlist_docs
    QUALIFY row_number() OVER (PARTITION BY crawl_id, id ORDER BY doc_id DESC) = 1
)
SELECT entry_id, crawl_id, id AS playlist_id, tracks.total AS listed_tracks, fetched_tracks,
       CASE
           WHEN fetched_tracks IS NULL THEN 'no_document'
           WHEN l.snapshot_id IS DISTINCT FROM f.snapshot_id THEN 'snapshot_differs'
           WHEN tracks.total IS DISTINCT FROM fetched_tracks THEN 'total_differs'
       END AS problem
FROM playlist_listings l LEFT JOIN fetched f USING (crawl_id, id)
WHERE id IS NOT NULL AND problem IS NOT NULL
