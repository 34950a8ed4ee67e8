SELECT crawl_id, playlist_id, added_at, track_id FROM document_items
