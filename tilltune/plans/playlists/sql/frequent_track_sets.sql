WITH subsets(track_a, track_b, track_c) AS (
    SELECT track_id, NULL, NULL FROM held_tracks
    UNION ALL
    SELECT a.track_id, b.track_id, NULL
    FROM held_tracks a JOIN held_tracks b ON a.playlist_id = b.playlist_id AND a.track_id < b.track_id
    UNION ALL
    SELECT a.track_id, b.track_id, c.track_id
    FROM held_tracks a
    JOIN held_tracks b ON a.playlist_id = b.playlist_id AND a.track_id < b.track_id
    JOIN held_tracks c ON b.playlist_id = c.playlist_id AND b.track_id < c.track_id
)
SELECT track_a, track_b, track_c, count(*) AS playlists, count(*) / total AS support
FROM subsets, (SELECT count(DISTINCT playlist_id) AS total FROM held_tracks)
GROUP BY track_a, track_b, track_c, total
HAVING count(*) >= 5 AND 1000 * count(*) >= total
