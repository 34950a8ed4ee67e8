SELECT category_id, row_number() OVER best_first::INT AS chart_rank, track_id, playlists, followers
FROM (
    SELECT category_id, track_id, count(*) AS playlists, sum(coalesce(followers, 0))::BIGINT AS followers
    FROM category_tracks
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY category_id ORDER BY playlists DESC, followers DESC, track_id)
QUALIFY chart_rank <= 20
