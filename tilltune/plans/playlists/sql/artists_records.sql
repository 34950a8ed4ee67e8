SELECT crawl_id, min(row_index) AS row_index, nullif(artist_id, '') AS id, nullif(artist_name, '') AS name
FROM numbered_credits
GROUP BY crawl_id, artist_id, artist_name
