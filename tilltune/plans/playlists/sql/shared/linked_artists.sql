SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS tracks,
       count(DISTINCT a.playlist_id) AS playlists, min(a.fetched_at) AS first_seen_at
FROM document_credits a JOIN document_credits b USING (doc_id, item_index)
WHERE a.track_id IS NOT NULL AND a.artist_id <> b.artist_id
GROUP BY ALL
