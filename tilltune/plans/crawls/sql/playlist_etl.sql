SELECT table_name, crawl_id, nullif(id, '') AS id, nullif(name, '') AS name,
       nullif(description, '') AS description, nullif(snapshot_id, '') AS snapshot_id,
       nullif(tracks_url, '') AS tracks_url, total_tracks, followers, nullif(playlist_id, '') AS playlist_id,
       nullif(playlist_added_at, '') AS playlist_added_at, nullif(track_id, '') AS track_id,
       nullif(artist_id, '') AS artist_id, nullif(album_type, '') AS album_type, popularity,
       nullif(uri, '') AS uri
FROM loaded_records JOIN crawl_runs USING (crawl_id)
WHERE category_id = 'latin'
