SELECT grain, period_start, seller_id, orders_received, is_active_seller FROM seller_periods
