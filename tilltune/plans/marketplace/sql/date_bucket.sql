SELECT order_id, order_purchase_timestamp::DATE AS placed_day,
       date_trunc('week', order_purchase_timestamp)::DATE AS placed_week,
       date_trunc('month', order_purchase_timestamp)::DATE AS placed_month
FROM shop_orders
