SELECT * FROM delivered_pairs ORDER BY placed_at DESC
