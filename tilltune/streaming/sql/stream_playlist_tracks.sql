SELECT response_id, page_offset + item_index AS position, crawl_id, playlist_id,
       added_at AS playlist_added_at, track_id
FROM page_items
