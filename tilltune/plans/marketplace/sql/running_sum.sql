SELECT product_category, placed_week, total_price, gmv FROM category_weeks
