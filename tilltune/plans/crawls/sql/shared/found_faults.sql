WITH versions AS (
    SELECT crawl_id, track_id, min(response_id) AS since
    FROM (
        SELECT response_id, crawl_id, track_id, album_type, name, popularity, uri FROM page_items
        UNION ALL BY NAME
        SELECT response_id, crawl_id FROM landed_pages WHERE endpoint = 'playlist' AND size = 0
    )
    GROUP BY crawl_id, track_id, album_type, name, popularity, uri
    QUALIFY count(*) OVER (PARTITION BY crawl_id, track_id) > 1
), findings(crawl_id, fault, endpoint, resource_id, page_offset, response_id, track_id) AS (
    SELECT crawl_id, 'no_listing', 'category', category_id, 0, NULL, NULL
    FROM crawl_runs r
    ANTI JOIN landed_pages p
        ON p.crawl_id = r.crawl_id AND endpoint = 'category' AND resource_id = category_id AND page_offset = 0
    UNION
    SELECT crawl_id, 'missing_page', next_endpoint, resource_id, if(is_sound, next_offset, NULL), response_id, NULL
    FROM dangling_pages
    UNION
    SELECT crawl_id, 'stray_page', endpoint, resource_id, page_offset, response_id, NULL
    FROM landed_pages t
    ANTI JOIN landed_pages p
        ON p.is_sound AND t.crawl_id = p.crawl_id AND t.resource_id = p.resource_id
       AND t.endpoint = p.next_endpoint AND t.page_offset = p.next_offset
    WHERE endpoint = 'items' OR page_offset <> 0
    UNION
    SELECT crawl_id, 'null_entry', 'category', resource_id, page_offset, response_id, NULL
    FROM page_entries
    WHERE playlist_id IS NULL
    UNION
    SELECT crawl_id, 'missing_playlist', 'playlist', playlist_id, 0, response_id, NULL
    FROM page_entries e
    ANTI JOIN landed_pages p ON p.crawl_id = e.crawl_id AND endpoint = 'playlist' AND p.resource_id = playlist_id
    WHERE playlist_id IS NOT NULL
    UNION
    SELECT p.crawl_id, 'track_conflict', endpoint, resource_id, page_offset, response_id, track_id
    FROM versions JOIN landed_pages p ON response_id = since
)
SELECT * FROM findings SEMI JOIN crawl_runs USING (crawl_id)
