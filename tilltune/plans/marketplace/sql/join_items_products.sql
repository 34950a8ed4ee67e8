SELECT product_id, i.* EXCLUDE (product_id), product_category_name AS product_category
FROM order_items i LEFT JOIN products USING (product_id)
