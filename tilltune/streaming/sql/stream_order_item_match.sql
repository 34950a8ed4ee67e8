SELECT i.order_id, order_item_id, seller_id, price, i.loaded_at, o.order_id IS NOT NULL AS matched,
       order_purchase_timestamp AS placed_at, order_status
FROM order_items i
LEFT JOIN shop_orders o
    ON o.order_id = i.order_id
   AND o.loaded_at BETWEEN i.loaded_at - INTERVAL 24 HOUR AND i.loaded_at + INTERVAL 24 HOUR
