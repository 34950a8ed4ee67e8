SELECT placed_month, grain, count(*) AS periods, avg(num_active_sellers) AS avg_active_sellers
FROM period_activity
GROUP BY ALL
