SELECT *, gmv::DOUBLE / nullif(lag(gmv) OVER by_week, 0)::DOUBLE AS gmv_growth_rate
FROM (
    SELECT seller_id, product_category, placed_week, sum(price) AS total_price,
           sum(sum(price)) OVER (PARTITION BY seller_id, product_category ORDER BY placed_week) AS gmv
    FROM delivered_sales
    GROUP BY seller_id, product_category, placed_week
)
WINDOW by_week AS (PARTITION BY seller_id, product_category ORDER BY placed_week)
