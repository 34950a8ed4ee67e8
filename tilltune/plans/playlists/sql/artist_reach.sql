WITH credits AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id, playlist_id) = 1 AS is_first
    FROM newest_documents JOIN document_credits USING (doc_id, playlist_id)
    WHERE artist_id IS NOT NULL
)
SELECT artist_id, count(DISTINCT track_id) AS tracks,
       count(DISTINCT track_id) FILTER (artist_index = 0) AS lead_tracks,
       count(DISTINCT playlist_id) AS playlists,
       coalesce(sum(followers) FILTER (is_first), 0)::BIGINT AS followers
FROM credits
GROUP BY ALL
