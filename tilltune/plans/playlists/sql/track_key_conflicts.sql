SELECT crawl_id, track_id, album_type, name, popularity, uri,
       count(*) OVER (PARTITION BY crawl_id, track_id) AS versions, count(*) AS occurrences
FROM document_items
GROUP BY crawl_id, track_id, album_type, name, popularity, uri
QUALIFY versions > 1
