WITH tries AS (
    SELECT *, status IS DISTINCT FROM 200 AS failed, bool_or(failed) OVER in_time AS has_failed,
           epoch_us(fetched_at) AS micros,
           lag(status) OVER in_time = 429
               AND micros - lag(micros) OVER in_time < lag(retry_after::BIGINT) OVER in_time * 1000000 AS is_early
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
    WINDOW in_time AS (PARTITION BY crawl_id, endpoint, resource_id, page_offset ORDER BY fetched_at, response_id)
)
SELECT crawl_id, endpoint, resource_id, page_offset, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       (min(micros) FILTER (has_failed AND NOT failed) - min(micros) FILTER (failed)) // 1000 AS recovery_ms,
       count(*) FILTER (is_early) AS early_retries
FROM tries
GROUP BY ALL
HAVING failures > 0
