WITH daily AS (
    SELECT track_id, fetched_at::DATE AS fetch_date, popularity
    FROM document_items
    WHERE track_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY track_id, fetch_date ORDER BY fetched_at DESC, doc_id DESC, item_index DESC
    ) = 1
)
SELECT *, popularity - lag(popularity) OVER by_day AS popularity_change,
       (fetch_date - lag(fetch_date) OVER by_day)::INT AS days_since
FROM daily
WINDOW by_day AS (PARTITION BY track_id ORDER BY fetch_date)
