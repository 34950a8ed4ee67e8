WITH entries AS (
    SELECT * FROM page_entries SEMI JOIN crawl_runs USING (crawl_id) ANTI JOIN found_faults USING (crawl_id)
), items AS (
    SELECT crawl_id, playlist_id, added_at, track_id, album_type, i.name, popularity, uri, artists
    FROM entries LEFT JOIN page_items i USING (crawl_id, playlist_id)
), credits AS (
    SELECT crawl_id, track_id, artist ->> '$.id' AS artist_id, artist ->> '$.name' AS name
    FROM (SELECT crawl_id, track_id, unnest([1]) AS at_least_one, unnest(artists) AS artist FROM items)
)
SELECT 'category_playlist_records' AS table_name, crawl_id, playlist_id AS id, name,
       replace(description, chr(10), '') AS description, snapshot_id, tracks_url, total_tracks
FROM entries
UNION ALL BY NAME
SELECT 'playlist_records' AS table_name, e.crawl_id, playlist_id AS id, followers
FROM entries e
JOIN landed_pages p ON p.crawl_id = e.crawl_id AND p.resource_id = playlist_id AND endpoint = 'playlist'
UNION ALL BY NAME
SELECT 'playlist_track_id_records' AS table_name, crawl_id, playlist_id, added_at AS playlist_added_at, track_id
FROM items
UNION ALL BY NAME
SELECT 'track_artist_id_records' AS table_name, crawl_id, artist_id, track_id FROM credits
UNION ALL BY NAME
SELECT DISTINCT 'tracks_records' AS table_name, crawl_id, track_id AS id, album_type, name, popularity, uri
FROM items
UNION ALL BY NAME
SELECT DISTINCT 'artists_records' AS table_name, crawl_id, artist_id AS id, name FROM credits
