SELECT DISTINCT playlist_id, followers, track_id
FROM newest_documents JOIN document_items USING (doc_id, playlist_id)
WHERE track_id IS NOT NULL
