SELECT placed_month, grain, max(num_active_sellers) AS peak_active_sellers FROM period_activity GROUP BY ALL
