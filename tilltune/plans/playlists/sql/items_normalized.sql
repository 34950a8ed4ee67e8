SELECT row_number() OVER (ORDER BY doc_id, item_index) - 1 AS row_index, doc_id, playlist_id, added_at,
       track_id, name AS track_name, popularity AS track_popularity, uri AS track_uri,
       album_type AS track_album_type, len(artists)::INT AS artist_count
FROM document_items
