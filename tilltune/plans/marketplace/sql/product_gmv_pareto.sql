SELECT product_id, total_price, row_number() OVER best_first AS gmv_rank,
       sum(total_price) OVER best_first AS cumulative_price,
       cumulative_price::DOUBLE / nullif(sum(total_price) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT product_id, sum(coalesce(price, 0)) AS total_price FROM delivered_sales GROUP BY ALL)
WHERE product_id IS NOT NULL
WINDOW best_first AS (ORDER BY total_price DESC, product_id)
