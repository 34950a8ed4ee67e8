SELECT category_id, t.table_name, count(DISTINCT t.crawl_id) AS crawls,
       CASE
           WHEN t.table_name IN ('tracks_records', 'artists_records')
           THEN count(DISTINCT (id, album_type, name, popularity, uri)) FILTER (r.crawl_id IS NOT NULL)
           ELSE count(r.crawl_id)
       END AS row_count
FROM loaded_crawl_tables t
LEFT JOIN loaded_records r ON r.crawl_id = t.crawl_id AND r.table_name = t.table_name
GROUP BY category_id, t.table_name
