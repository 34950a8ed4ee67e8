SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY doc_id, item_index, artist_index) - 1 AS row_index
FROM document_credits
