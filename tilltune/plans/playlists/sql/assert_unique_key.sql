SELECT doc_id, crawl_id, id AS playlist_id FROM playlist_docs
