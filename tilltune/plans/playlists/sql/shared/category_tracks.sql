SELECT DISTINCT category_id, playlist_id, followers, track_id
FROM playlist_listings JOIN held_tracks ON playlist_id = id
