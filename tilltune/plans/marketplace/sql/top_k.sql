SELECT seller_id, count(*) AS orders_received
FROM delivered_pairs
GROUP BY ALL
ORDER BY orders_received DESC, seller_id NULLS LAST
LIMIT 10
