SELECT e.crawl_id, e.resource_id, e.page_offset, entry_index, playlist_id, p.snapshot_id, followers
FROM page_entries e
JOIN landed_pages p
    ON p.crawl_id = e.crawl_id AND p.resource_id = playlist_id AND endpoint = 'playlist' AND p.page_offset = 0
