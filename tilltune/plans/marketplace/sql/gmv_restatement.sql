WITH states AS (
    SELECT false AS is_after, order_id, order_purchase_timestamp, order_status FROM shop_orders
    UNION ALL
    SELECT true, order_id, order_purchase_timestamp, order_status FROM changed_orders
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS placed_month,
       product_category_name AS product_category,
       count(*) FILTER (NOT is_after) AS units_before, count(*) FILTER (is_after) AS units_after,
       coalesce(sum(price) FILTER (NOT is_after), 0) AS gmv_before,
       coalesce(sum(price) FILTER (is_after), 0) AS gmv_after, gmv_after - gmv_before AS gmv_change
FROM order_items JOIN states USING (order_id) LEFT JOIN products USING (product_id)
WHERE order_status = 'delivered' AND year(order_purchase_timestamp) = 2017
GROUP BY 1, 2
