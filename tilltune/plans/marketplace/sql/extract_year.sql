SELECT order_id, year(order_purchase_timestamp)::INT AS placed_year FROM shop_orders
