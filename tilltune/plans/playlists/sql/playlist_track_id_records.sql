SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY doc_id, item_index) - 1 AS row_index,
       nullif(playlist_id, '') AS playlist_id, nullif(added_at, '') AS playlist_added_at,
       nullif(track_id, '') AS track_id
FROM document_items
