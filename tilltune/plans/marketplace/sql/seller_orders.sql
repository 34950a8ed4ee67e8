SELECT order_id, seller_id, placed_at FROM delivered_pairs
