SELECT DISTINCT crawl_id, fault FROM found_faults
