SELECT * FROM shop_orders WHERE year(order_purchase_timestamp) = 2017
