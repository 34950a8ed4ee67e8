SELECT * EXCLUDE (entry), entry ->> '$.id' AS playlist_id, entry ->> '$.name' AS name,
       entry ->> '$.description' AS description, entry ->> '$.snapshot_id' AS snapshot_id,
       entry ->> '$.tracks.href' AS tracks_url, (entry ->> '$.tracks.total')::BIGINT AS total_tracks
FROM (
    SELECT response_id, crawl_id, resource_id, page_offset, fetched_at,
           unnest(range(size))::INT AS entry_index, unnest(elements) AS entry
    FROM landed_pages
    WHERE endpoint = 'category'
)
