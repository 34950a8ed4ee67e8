SELECT endpoint, crawl_id, resource_id, page_offset, response_id, size, next
FROM landed_pages
WHERE next IS NOT NULL
