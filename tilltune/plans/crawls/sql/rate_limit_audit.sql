SELECT crawl_id, endpoint, count(*) AS calls, max(recent) AS peak_load,
       count(*) FILTER (recent > 100) AS calls_over_limit, count(*) FILTER (status = 429) AS throttled
FROM loaded_calls
GROUP BY ALL
