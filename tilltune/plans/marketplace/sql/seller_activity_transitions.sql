WITH sellers AS (
    SELECT list(month(period_start)) AS active_in
    FROM seller_periods
    WHERE grain = 'month' AND is_active_seller = 1
    GROUP BY seller_id
), states AS (
    SELECT make_date(2017, number, 1) AS placed_month, list_contains(active_in, number) AS is_active,
           list_contains(active_in, number - 1) AS was_active, list_min(active_in) = number AS is_first
    FROM range(1, 13) AS months(number)
    LEFT JOIN sellers ON true
)
SELECT placed_month, count(*) FILTER (is_active) AS active_sellers, count(*) FILTER (is_first) AS newly_active,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS returned,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states
GROUP BY ALL
