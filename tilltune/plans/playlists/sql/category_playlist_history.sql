WITH weekly AS (
    SELECT category_id, date_trunc('week', fetched_at)::DATE AS fetch_week, count(DISTINCT crawl_id) AS crawls,
           list_distinct(list(id)) AS ids
    FROM playlist_listings
    GROUP BY ALL
), compared AS (
    SELECT *, lag(ids) OVER (PARTITION BY category_id ORDER BY fetch_week) AS earlier FROM weekly
)
SELECT category_id, fetch_week, crawls, len(ids) AS playlists,
       CASE WHEN earlier IS NOT NULL THEN len(ids) - len(list_intersect(ids, earlier)) END AS added,
       len(earlier) - len(list_intersect(ids, earlier)) AS dropped
FROM compared
