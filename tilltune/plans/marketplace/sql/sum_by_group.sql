SELECT product_category, placed_week, total_price FROM category_weeks
