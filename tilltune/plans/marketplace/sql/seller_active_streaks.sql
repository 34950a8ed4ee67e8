WITH active AS (
    SELECT *, lag(period_start) OVER (PARTITION BY seller_id ORDER BY period_start) AS previous_week
    FROM seller_periods
    WHERE grain = 'week' AND is_active_seller = 1
), numbered AS (
    SELECT *, count(*) FILTER (previous_week IS DISTINCT FROM period_start - 7)
                  OVER (PARTITION BY seller_id ORDER BY period_start) AS streak
    FROM active
)
SELECT seller_id, min(period_start) AS first_week, max(period_start) AS last_week, count(*) AS weeks,
       sum(orders_received)::BIGINT AS orders_received
FROM numbered
GROUP BY seller_id, streak
