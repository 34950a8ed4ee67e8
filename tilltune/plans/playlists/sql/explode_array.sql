SELECT doc_id, item_index, track_id FROM document_items
