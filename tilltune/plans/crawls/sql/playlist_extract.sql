WITH contents AS (
    SELECT crawl_id, playlist_id, count(*) AS items,
           string_agg(track_id, ',' ORDER BY endpoint = 'items', page_offset, item_index) AS ids
    FROM page_items
    WHERE endpoint = 'items' OR page_offset = 0
    GROUP BY ALL
)
SELECT e.crawl_id, e.page_offset, entry_index, e.playlist_id, followers, coalesce(items, 0) AS item_count,
       coalesce(ids, '') AS track_ids
FROM page_entries e
JOIN landed_pages p
    ON p.crawl_id = e.crawl_id AND p.resource_id = e.playlist_id AND endpoint = 'playlist' AND p.page_offset = 0
LEFT JOIN contents c ON c.crawl_id = e.crawl_id AND c.playlist_id = e.playlist_id
WHERE e.resource_id = 'latin'
