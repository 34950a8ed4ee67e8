SELECT response_id, crawl_id, endpoint, resource_id, page_offset, status, fetched_at,
       document ->> '$.error.message' AS message
FROM judged_responses
WHERE status IS DISTINCT FROM 200
