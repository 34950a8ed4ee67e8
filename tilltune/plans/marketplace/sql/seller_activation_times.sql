SELECT grain, date_trunc(grain, placed_at)::DATE AS period_start, seller_id, order_id,
       placed_at AS activated_at,
       count(*) OVER (PARTITION BY grain, period_start, seller_id) AS orders_received
FROM delivered_pairs JOIN grain_thresholds ON grain <> 'day'
QUALIFY row_number() OVER (PARTITION BY grain, period_start, seller_id ORDER BY placed_at, order_id) = minimum
