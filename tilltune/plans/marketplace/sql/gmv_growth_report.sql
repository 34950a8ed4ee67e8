SELECT w.placed_week, w.product_category, w.gmv, w.gmv_growth_rate
FROM leading_categories c
LEFT JOIN category_weeks w ON w.product_category = c.product_category
