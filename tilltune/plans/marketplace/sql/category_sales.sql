SELECT order_item_id, order_id, product_id, price, placed_at, order_status, product_category
FROM delivered_sales
