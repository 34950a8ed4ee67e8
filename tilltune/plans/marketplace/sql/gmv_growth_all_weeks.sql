WITH calendar AS (
    SELECT DISTINCT product_category, DATE '2016-12-26' + 7 * range::INT AS placed_week
    FROM delivered_sales, range(53)
    WHERE product_category IS NOT NULL
), filled AS (
    SELECT placed_week, product_category, coalesce(w.total_price, 0) AS total_price,
           sum(coalesce(w.total_price, 0)) OVER (PARTITION BY product_category ORDER BY placed_week) AS gmv
    FROM calendar LEFT JOIN category_weeks w USING (product_category, placed_week)
)
SELECT *, gmv::DOUBLE / nullif(lag(gmv) OVER by_week, 0)::DOUBLE AS gmv_growth_rate
FROM filled
WINDOW by_week AS (PARTITION BY product_category ORDER BY placed_week)
