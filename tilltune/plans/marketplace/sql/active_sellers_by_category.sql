WITH sellers AS (
    SELECT product_category, grain, date_trunc(grain, placed_at) AS period_start, seller_id,
           count(DISTINCT order_id) >= min(minimum) AS is_active
    FROM delivered_sales JOIN grain_thresholds ON true
    GROUP BY 1, 2, 3, 4
), periods AS (
    SELECT product_category, grain, period_start, count(*) FILTER (is_active) AS active
    FROM sellers
    GROUP BY ALL
)
SELECT product_category, date_trunc('month', period_start)::DATE AS placed_month,
       max(active) FILTER (grain = 'month') AS monthly_active_sellers,
       avg(active) FILTER (grain = 'week') AS avg_weekly_active_sellers,
       avg(active) FILTER (grain = 'day') AS avg_daily_active_sellers
FROM periods
GROUP BY ALL
HAVING bool_or(grain = 'month')
