SELECT placed_week, product_category, total_price, gmv
FROM leading_categories LEFT JOIN category_weeks USING (product_category)
