SELECT crawl_id, row_index, nullif(artist_id, '') AS artist_id, nullif(track_id, '') AS track_id
FROM numbered_credits
