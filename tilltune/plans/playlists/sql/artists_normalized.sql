SELECT doc_id, item_index, artist_index, playlist_id, track_id, artist_id, artist_name FROM document_credits
