WITH tested(check_name, fails) AS (
    SELECT 'order_without_time', order_purchase_timestamp IS NULL FROM shop_orders
    UNION ALL
    SELECT 'order_without_status', order_status IS NULL FROM shop_orders
    UNION ALL
    SELECT 'order_without_items', order_id NOT IN (SELECT order_id FROM order_items) FROM shop_orders
    UNION ALL
    SELECT 'item_without_order', order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_items
    UNION ALL
    SELECT 'item_without_product', product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
    FROM order_items
    UNION ALL
    SELECT 'item_without_seller', seller_id IS NULL FROM order_items
    UNION ALL
    SELECT 'item_without_price', price IS NULL OR price <= 0 FROM order_items
    UNION ALL
    SELECT 'item_repeated_key', row_number() OVER (PARTITION BY order_id, order_item_id) > 1 FROM order_items
    UNION ALL
    SELECT 'product_without_category', coalesce(product_category_name, '') = '' FROM products
)
SELECT check_name, count(fails) AS row_count, count(*) FILTER (fails) AS failures
FROM unnest([
    'order_without_time', 'order_without_status', 'order_without_items', 'item_without_order',
    'item_without_product', 'item_without_seller', 'item_without_price', 'item_repeated_key',
    'product_without_category'
]) AS checks(check_name)
LEFT JOIN tested USING (check_name)
GROUP BY ALL
