SELECT * EXCLUDE (item), item ->> '$.added_at' AS added_at, item ->> '$.track.id' AS track_id,
       item ->> '$.track.album.album_type' AS album_type, item ->> '$.track.name' AS name,
       (item ->> '$.track.popularity')::INT AS popularity, item ->> '$.track.uri' AS uri,
       json_extract(item, '$.track.artists[*]') AS artists
FROM (
    SELECT response_id, crawl_id, endpoint, resource_id AS playlist_id, page_offset,
           unnest(range(size)) AS item_index, unnest(elements) AS item
    FROM landed_pages
    WHERE endpoint <> 'category'
)
