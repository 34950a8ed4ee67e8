SELECT entry_id, crawl_id, nullif(category_id, '') AS category_id, fetched_at, nullif(id, '') AS id,
       nullif(name, '') AS name, nullif(description, '') AS description, nullif(snapshot_id, '') AS snapshot_id,
       nullif(tracks.href, '') AS tracks_href, tracks.total AS tracks_total
FROM playlist_listings
