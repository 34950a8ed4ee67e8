WITH opened AS (
    SELECT crawl_id, resource_id AS playlist_id FROM landed_pages WHERE endpoint = 'playlist' AND page_offset = 0
), numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY crawl_id, playlist_id ORDER BY endpoint = 'items', page_offset, item_index
              ) - 1 AS position
    FROM page_items
    WHERE endpoint = 'items' OR page_offset = 0
)
SELECT crawl_id, playlist_id, position, added_at, track_id, name AS track_name, popularity
FROM opened LEFT JOIN numbered USING (crawl_id, playlist_id)
