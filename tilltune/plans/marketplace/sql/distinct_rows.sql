SELECT DISTINCT order_id, seller_id FROM order_items
