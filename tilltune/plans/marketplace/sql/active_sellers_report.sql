SELECT m.placed_month, max(m.num_active_sellers) AS monthly_active_sellers,
       avg(w.num_active_sellers) AS avg_weekly_active_sellers,
       avg(d.num_active_sellers) AS avg_daily_active_sellers
FROM period_activity m
LEFT JOIN period_activity w ON w.grain = 'week' AND w.placed_month = m.placed_month
LEFT JOIN period_activity d ON d.grain = 'day' AND d.placed_month = m.placed_month
WHERE m.grain = 'month'
GROUP BY ALL
