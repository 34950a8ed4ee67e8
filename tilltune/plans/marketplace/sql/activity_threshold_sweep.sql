SELECT grain, period_start, min_orders,
       count(*) FILTER (orders_received = min_orders) AS sellers_at,
       count(*) FILTER (orders_received >= min_orders) AS active_sellers,
       active_sellers / count(*) AS active_share
FROM (SELECT DISTINCT grain, period_start, orders_received AS min_orders FROM seller_periods)
JOIN seller_periods USING (grain, period_start)
GROUP BY 1, 2, 3
