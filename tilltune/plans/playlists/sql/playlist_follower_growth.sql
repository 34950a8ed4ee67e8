WITH weekly AS (
    SELECT id AS playlist_id, date_trunc('week', fetched_at)::DATE AS fetch_week, d.followers.total AS followers
    FROM playlist_docs d
    WHERE d.followers.total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetch_week ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT *, followers - lag(followers) OVER by_week AS follower_change,
       followers / nullif(lag(followers) OVER by_week, 0) AS growth_rate
FROM weekly
WINDOW by_week AS (PARTITION BY playlist_id ORDER BY fetch_week)
