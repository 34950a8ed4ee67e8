SELECT order_id, order_item_id, product_id, seller_id, price, loaded_at FROM order_items
