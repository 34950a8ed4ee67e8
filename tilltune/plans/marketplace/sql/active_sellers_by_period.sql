SELECT grain, period_start, placed_month, num_active_sellers FROM period_activity
