WITH entries AS (
    SELECT crawl_id, playlist_id, row_number() OVER (ORDER BY crawl_id, resource_id, page_offset, entry_index) AS place
    FROM page_entries
    SEMI JOIN crawl_runs USING (crawl_id)
    ANTI JOIN found_faults USING (crawl_id)
    ANTI JOIN playlist_listings USING (crawl_id)
)
SELECT place + coalesce(greatest(
           (SELECT max(entry_id) FROM playlist_listings), (SELECT max(doc_id) FROM playlist_docs)
       ), 0) AS doc_id,
       e.crawl_id, fetched_at, playlist_id, snapshot_id, followers,
       (SELECT count(*) FROM page_items i WHERE i.crawl_id = e.crawl_id AND i.playlist_id = e.playlist_id) AS item_count
FROM entries e
JOIN landed_pages p ON p.crawl_id = e.crawl_id AND resource_id = playlist_id AND endpoint = 'playlist'
