WITH RECURSIVE links AS (
    SELECT p.* EXCLUDE (elements), t.response_id AS target_id
    FROM landed_pages p
    LEFT JOIN landed_pages t
        ON t.crawl_id = p.crawl_id AND t.resource_id = p.resource_id
       AND t.endpoint = p.next_endpoint AND t.page_offset = p.next_offset
), walks(first_endpoint, response_id, visited, item_count) AS (
    SELECT endpoint, response_id, [response_id], size::BIGINT
    FROM links
    WHERE endpoint <> 'items' AND page_offset = 0
    UNION ALL
    SELECT first_endpoint, t.response_id, list_append(visited, t.response_id), item_count + t.size
    FROM walks JOIN links p USING (response_id) JOIN links t ON t.response_id = p.target_id
    WHERE NOT list_contains(visited, t.response_id)
)
SELECT crawl_id, first_endpoint AS endpoint, resource_id,
       CASE
           WHEN next IS NULL THEN 'complete'
           WHEN next_offset IS NULL THEN 'bad_cursor'
           WHEN target_id IS NULL THEN 'missing'
           ELSE 'loop'
       END AS outcome,
       len(visited) AS pages, item_count, page_offset AS last_offset
FROM walks JOIN links USING (response_id)
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY visited[1])
