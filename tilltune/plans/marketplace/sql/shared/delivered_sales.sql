SELECT i.*, o.order_purchase_timestamp AS placed_at, o.order_status, o.loaded_at AS order_loaded_at,
       p.product_category_name AS product_category,
       date_trunc('week', o.order_purchase_timestamp)::DATE AS placed_week,
       date_trunc('month', o.order_purchase_timestamp)::DATE AS placed_month
FROM order_items i
JOIN shop_orders o USING (order_id)
LEFT JOIN products p USING (product_id)
WHERE o.order_status = 'delivered' AND year(o.order_purchase_timestamp) = 2017
