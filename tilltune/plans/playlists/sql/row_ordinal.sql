SELECT entry_id, id, row_number() OVER (ORDER BY entry_id) - 1 AS row_index FROM playlist_listings
