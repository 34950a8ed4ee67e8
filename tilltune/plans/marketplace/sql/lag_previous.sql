SELECT product_category, placed_week, total_price, gmv,
       lag(placed_week) OVER by_week AS previous_placed_week, lag(gmv) OVER by_week AS previous_gmv
FROM category_weeks
WINDOW by_week AS (PARTITION BY product_category ORDER BY placed_week)
