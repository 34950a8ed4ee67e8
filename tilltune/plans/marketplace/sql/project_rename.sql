SELECT order_id, order_purchase_timestamp AS placed_at, order_status FROM shop_orders
