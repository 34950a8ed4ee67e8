SELECT * FROM linked_artists WHERE artist_a < artist_b
