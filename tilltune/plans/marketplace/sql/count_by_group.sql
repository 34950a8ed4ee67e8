SELECT period_start AS placed_date, seller_id, orders_received FROM seller_periods WHERE grain = 'day'
