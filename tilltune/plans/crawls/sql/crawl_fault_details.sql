SELECT f.*, last_attempt_id, last_verdict
FROM found_faults f
LEFT JOIN (
    SELECT crawl_id, endpoint, resource_id, page_offset, max(response_id) AS last_attempt_id,
           arg_max(verdict, response_id) AS last_verdict
    FROM judged_responses
    GROUP BY ALL
) USING (crawl_id, endpoint, resource_id, page_offset)
