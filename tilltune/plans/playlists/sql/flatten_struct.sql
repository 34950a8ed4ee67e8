SELECT * EXCLUDE (tracks), tracks.href AS tracks_href, tracks.total AS tracks_total FROM playlist_listings
