SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * range) AS window_start, endpoint,
       count(*) AS responses, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (status = 429) AS throttled, failures / responses AS failure_rate
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses), range(4)
GROUP BY 1, 2
