WITH versions AS (
    SELECT DISTINCT crawl_id, track_id, album_type, name, popularity, uri FROM document_items
)
SELECT crawl_id, nullif(track_id, '') AS id, nullif(album_type, '') AS album_type, nullif(name, '') AS name,
       popularity, nullif(uri, '') AS uri
FROM versions
WHERE crawl_id NOT IN (SELECT crawl_id FROM versions GROUP BY crawl_id, track_id HAVING count(*) > 1)
