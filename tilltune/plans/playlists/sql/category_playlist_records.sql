SELECT crawl_id, nullif(id, '') AS id, nullif(replace(description, chr(10), ''), '') AS description,
       nullif(name, '') AS name, nullif(snapshot_id, '') AS snapshot_id,
       nullif(tracks.href, '') AS tracks_url, tracks.total AS total_tracks
FROM playlist_listings
