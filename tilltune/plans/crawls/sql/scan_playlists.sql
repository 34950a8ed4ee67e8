SELECT crawl_id, resource_id, page_offset, response_id, size, next, snapshot_id, followers
FROM landed_pages
WHERE endpoint = 'playlist'
