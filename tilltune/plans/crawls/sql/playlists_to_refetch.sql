SELECT playlist_id, e.snapshot_id AS listed_snapshot_id, d.snapshot_id AS stored_snapshot_id,
       CASE
           WHEN doc_id IS NULL THEN 'new'
           WHEN e.snapshot_id = d.snapshot_id THEN 'skip'
           ELSE 'refetch'
       END AS action
FROM page_entries e LEFT JOIN newest_documents d USING (playlist_id)
WHERE playlist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY playlist_id ORDER BY fetched_at DESC, response_id DESC, entry_index DESC
) = 1
