SELECT crawl_id, resource_id AS category_id,
       row_number() OVER (PARTITION BY crawl_id, resource_id ORDER BY page_offset, entry_index) - 1 AS position,
       playlist_id, name, description, snapshot_id, total_tracks
FROM page_entries
