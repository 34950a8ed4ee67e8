SELECT i.*, o.order_purchase_timestamp AS placed_at, o.order_status
FROM order_items i LEFT JOIN shop_orders o USING (order_id)
