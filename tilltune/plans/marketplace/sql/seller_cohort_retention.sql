WITH sellers AS (
    SELECT list(DISTINCT date_trunc('month', order_purchase_timestamp)::TIMESTAMP) AS selling_in
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY seller_id
), followed AS (
    SELECT selling_in, list_min(selling_in) AS cohort,
           unnest(generate_series(
               list_min(selling_in), (SELECT max(list_max(selling_in)) FROM sellers), INTERVAL 1 MONTH
           )) AS later
    FROM sellers
)
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, later)::INT AS months_since,
       count(*) AS cohort_size, count(*) FILTER (list_contains(selling_in, later)) AS selling,
       selling / cohort_size AS retention
FROM followed
GROUP BY 1, 2
