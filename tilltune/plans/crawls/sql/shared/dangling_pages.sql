SELECT *
FROM landed_pages p
WHERE next IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM landed_pages t
    WHERE p.is_sound AND t.crawl_id = p.crawl_id AND t.resource_id = p.resource_id
      AND t.endpoint = p.next_endpoint AND t.page_offset = p.next_offset
)
