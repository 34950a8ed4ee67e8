WITH fetches AS (
    SELECT response_id, crawl_id, resource_id AS playlist_id, snapshot_id
    FROM landed_pages p
    WHERE endpoint = 'playlist' AND NOT EXISTS (
        SELECT 1
        FROM dangling_pages d
        WHERE d.crawl_id = p.crawl_id AND d.resource_id = p.resource_id
          AND (d.endpoint = 'items' OR d.response_id = p.response_id)
    )
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY fetched_at DESC, response_id DESC) = 1
), replacing AS (
    SELECT * FROM fetches ANTI JOIN newest_documents USING (playlist_id, snapshot_id)
)
SELECT playlist_id, item_index::BIGINT AS position, snapshot_id, added_at AS playlist_added_at, track_id,
       'stored' AS origin
FROM newest_documents JOIN document_items USING (doc_id, playlist_id) ANTI JOIN replacing USING (playlist_id)
WHERE item_index IS NOT NULL
UNION ALL
SELECT playlist_id,
       row_number() OVER (PARTITION BY playlist_id ORDER BY endpoint = 'items', page_offset, item_index) - 1,
       snapshot_id, added_at, track_id, 'fetched'
FROM replacing r JOIN page_items i USING (crawl_id, playlist_id)
WHERE endpoint = 'items' OR i.response_id = r.response_id
