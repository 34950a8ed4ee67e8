SELECT crawl_id, resource_id, page_offset, response_id, size, next
FROM landed_pages
WHERE endpoint = 'category' AND resource_id = 'latin'
