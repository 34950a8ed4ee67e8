SELECT endpoint, (recent + 9) // 10 * 10 AS load_up_to, count(*) AS calls,
       count(*) FILTER (status = 429) AS throttled, throttled / calls AS throttle_rate
FROM loaded_calls
GROUP BY 1, 2
