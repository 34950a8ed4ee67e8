SELECT order_id, order_purchase_timestamp, order_status, changed_at FROM changed_orders
