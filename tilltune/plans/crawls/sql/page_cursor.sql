SELECT response_id, next, next_offset, next_limit FROM landed_pages WHERE next IS NOT NULL
