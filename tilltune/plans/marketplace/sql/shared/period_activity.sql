SELECT grain, period_start, date_trunc('month', period_start)::DATE AS placed_month, count(*) AS sellers,
       sum(is_active_seller)::BIGINT AS num_active_sellers
FROM seller_periods
GROUP BY ALL
