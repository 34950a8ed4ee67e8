SELECT placed_week, product_category, num_sold, total_price, gmv FROM category_weeks
