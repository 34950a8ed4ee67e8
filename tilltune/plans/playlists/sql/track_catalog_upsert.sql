SELECT track_id, album_type, name, popularity, uri, min(fetched_at) OVER track AS first_seen_at,
       fetched_at AS last_seen_at
FROM document_items
WHERE track_id IS NOT NULL
WINDOW track AS (PARTITION BY track_id)
QUALIFY row_number() OVER (track ORDER BY fetched_at DESC, doc_id DESC, item_index DESC) = 1
