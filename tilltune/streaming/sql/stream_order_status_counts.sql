SELECT date_trunc('month', order_purchase_timestamp)::DATE AS placed_month, order_status,
       count(*) AS order_count
FROM changed_orders
GROUP BY ALL
