SELECT response_id, crawl_id, resource_id, next_endpoint AS wanted_endpoint,
       if(is_sound, next_offset, NULL) AS wanted_offset, if(is_sound, next_limit, NULL) AS wanted_limit
FROM dangling_pages
