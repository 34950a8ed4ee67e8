SELECT grain, period_start, sellers, num_active_sellers FROM period_activity
