SELECT * FROM seller_periods WHERE grain = 'week'
