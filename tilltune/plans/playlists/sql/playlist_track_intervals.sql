WITH fetches AS (
    SELECT doc_id, row_number() OVER in_time AS number, lead(fetched_at) OVER in_time AS next_fetched_at
    FROM playlist_docs
    WHERE tracks.items IS NOT NULL
    WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at, doc_id)
), held AS (
    SELECT *, number - row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY number) AS stay
    FROM (SELECT DISTINCT doc_id, playlist_id, fetched_at, track_id FROM document_items)
    JOIN fetches USING (doc_id)
    WHERE track_id IS NOT NULL
)
SELECT playlist_id, track_id, first(doc_id ORDER BY number) AS first_doc_id, min(fetched_at) AS seen_from,
       last(next_fetched_at ORDER BY number) AS gone_at, count(*) AS documents
FROM held
GROUP BY playlist_id, track_id, stay
