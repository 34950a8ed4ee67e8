SELECT order_id, order_item_id, product_id, seller_id, price, loaded_at, count(*) OVER unit AS copies,
       CASE
           WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'no_order'
           WHEN seller_id IS NULL THEN 'no_seller'
           WHEN product_id IS NULL THEN 'no_product'
           WHEN price IS NULL OR price < 0 THEN 'no_price'
           ELSE 'ok'
       END AS verdict
FROM order_items
WINDOW unit AS (PARTITION BY order_id, order_item_id)
QUALIFY row_number() OVER (unit ORDER BY loaded_at DESC, price DESC, product_id DESC, seller_id DESC) = 1
