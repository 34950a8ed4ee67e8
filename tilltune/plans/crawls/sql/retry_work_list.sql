WITH wanted AS (
    SELECT DISTINCT crawl_id, endpoint, resource_id, page_offset
    FROM found_faults
    WHERE fault IN ('no_listing', 'missing_page', 'missing_playlist') AND page_offset IS NOT NULL
    UNION
    SELECT crawl_id, endpoint, resource_id, page_offset
    FROM landed_pages SEMI JOIN crawl_runs USING (crawl_id)
    WHERE next IS NOT NULL AND NOT is_sound
)
SELECT crawl_id, endpoint, resource_id, page_offset, count(response_id) OVER request AS attempts,
       fetched_at + to_seconds(greatest(least(2 ** (attempts - 1), 3600), if(status = 429, retry_after, 0)))
           AS not_before
FROM wanted LEFT JOIN judged_responses USING (crawl_id, endpoint, resource_id, page_offset)
WINDOW request AS (PARTITION BY crawl_id, endpoint, resource_id, page_offset)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
