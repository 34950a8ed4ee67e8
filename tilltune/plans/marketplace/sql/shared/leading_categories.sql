SELECT product_category, count(*) AS num_sold
FROM delivered_sales
WHERE placed_month = DATE '2017-11-01'
GROUP BY ALL
ORDER BY num_sold DESC, product_category NULLS LAST
LIMIT 3
