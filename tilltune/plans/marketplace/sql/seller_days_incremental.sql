SELECT placed_at::DATE AS placed_date, seller_id, count(*) AS orders_received, max(known_at) AS complete_at
FROM (
    SELECT order_id, seller_id, placed_at, greatest(min(loaded_at), min(order_loaded_at)) AS known_at
    FROM delivered_sales
    GROUP BY ALL
)
GROUP BY ALL
