SELECT placed_month,
       row_number() OVER (PARTITION BY placed_month ORDER BY count(*) DESC, product_category)::INT AS sales_rank,
       product_category, count(*) AS num_sold
FROM delivered_sales
GROUP BY placed_month, product_category
QUALIFY sales_rank <= 3
