SELECT DISTINCT ON (id, snapshot_id) id, snapshot_id, entry_id FROM playlist_listings ORDER BY entry_id
