SELECT period_start, num_active_sellers FROM period_activity WHERE grain = 'week'
