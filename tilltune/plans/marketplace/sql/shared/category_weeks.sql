SELECT *, gmv::DOUBLE / nullif(lag(gmv) OVER by_week, 0)::DOUBLE AS gmv_growth_rate
FROM (
    SELECT product_category, placed_week, count(*) AS num_sold, sum(price) AS total_price,
           sum(sum(price)) OVER (PARTITION BY product_category ORDER BY placed_week) AS gmv
    FROM delivered_sales
    GROUP BY product_category, placed_week
)
WINDOW by_week AS (PARTITION BY product_category ORDER BY placed_week)
