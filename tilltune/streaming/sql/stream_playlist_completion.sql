SELECT crawl_id, resource_id AS playlist_id, count(*) AS pages, sum(size)::BIGINT AS item_count,
       max(fetched_at) AS last_fetched_at,
       bool_or(endpoint = 'playlist' AND page_offset = 0)
           AND NOT bool_or(response_id IN (SELECT response_id FROM dangling_pages)) AS is_complete
FROM landed_pages
WHERE endpoint <> 'category'
GROUP BY crawl_id, resource_id
