SELECT product_category, num_sold FROM leading_categories
