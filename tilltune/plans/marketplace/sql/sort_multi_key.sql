SELECT product_category, placed_week, total_price, gmv
FROM category_weeks
ORDER BY placed_week NULLS LAST, product_category NULLS LAST
