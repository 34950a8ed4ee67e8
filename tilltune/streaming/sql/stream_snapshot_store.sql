SELECT id AS playlist_id, snapshot_id, min(fetched_at) OVER (PARTITION BY id, snapshot_id) AS snapshot_since,
       fetched_at AS last_listed_at, count(DISTINCT snapshot_id) OVER (PARTITION BY id) AS snapshots
FROM playlist_listings
WHERE id IS NOT NULL AND snapshot_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, entry_id DESC) = 1
