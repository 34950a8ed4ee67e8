SELECT product_category, placed_week, total_price, gmv, gmv_growth_rate FROM category_weeks
