SELECT doc_id, crawl_id, fetched_at, playlist_id, item_index, track_id, artist_index,
       artist.id AS artist_id, artist.name AS artist_name
FROM (
    SELECT *, unnest([1]) AS at_least_one, unnest(range(len(artists)))::INT AS artist_index,
           unnest(artists) AS artist
    FROM document_items
)
