SELECT doc_id, crawl_id, fetched_at, playlist_id, item_index, item.added_at, item.track.id AS track_id,
       item.track.album.album_type, item.track.name, item.track.popularity, item.track.uri, item.track.artists
FROM (
    SELECT doc_id, crawl_id, fetched_at, id AS playlist_id, unnest([1]) AS at_least_one,
           unnest(range(len(tracks.items)))::INT AS item_index, unnest(tracks.items) AS item
    FROM playlist_docs
)
