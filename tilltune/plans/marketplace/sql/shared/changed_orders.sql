SELECT order_id, order_purchase_timestamp, order_status, NULL::TIMESTAMP AS changed_at
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_updates)
UNION ALL
SELECT order_id, order_purchase_timestamp, order_status, changed_at
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
