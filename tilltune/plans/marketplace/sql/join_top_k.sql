SELECT product_category, placed_week, total_price
FROM leading_categories LEFT JOIN category_weeks USING (product_category)
