WITH calendar AS (
    SELECT DATE '2017-01-01' + range::INT AS placed_date FROM range(365)
), trailing_orders AS (
    SELECT placed_date, seller_id,
           count(*) FILTER (placed_at::DATE = placed_date) AS in_1,
           count(*) FILTER (placed_at::DATE > placed_date - 7) AS in_7,
           count(placed_at) AS in_30
    FROM calendar
    LEFT JOIN delivered_pairs ON placed_at::DATE BETWEEN placed_date - 29 AND placed_date
    GROUP BY placed_date, seller_id
)
SELECT placed_date, count(*) FILTER (in_1 >= 1) AS active_1d, count(*) FILTER (in_7 >= 5) AS active_7d,
       count(*) FILTER (in_30 >= 25) AS active_30d
FROM trailing_orders
GROUP BY ALL
