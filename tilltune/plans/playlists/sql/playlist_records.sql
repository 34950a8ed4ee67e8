SELECT crawl_id, nullif(id, '') AS id, followers.total AS followers FROM playlist_docs
