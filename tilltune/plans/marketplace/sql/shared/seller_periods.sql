SELECT grain, date_trunc(grain, placed_at)::DATE AS period_start, seller_id, count(*) AS orders_received,
       (count(*) >= min(minimum))::INT AS is_active_seller
FROM delivered_pairs JOIN grain_thresholds ON true
GROUP BY 1, 2, 3
