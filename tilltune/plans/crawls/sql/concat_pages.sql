SELECT crawl_id, resource_id, page_offset, entry_index, playlist_id FROM page_entries
