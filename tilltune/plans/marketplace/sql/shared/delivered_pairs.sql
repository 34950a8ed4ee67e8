SELECT DISTINCT order_id, seller_id, placed_at FROM delivered_sales
