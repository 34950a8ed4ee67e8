SELECT doc_id, id AS playlist_id, snapshot_id, followers.total AS followers
FROM playlist_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_id DESC) = 1
