SELECT entry_id, regexp_replace(description, '\n', '', 'g') AS description FROM playlist_listings
