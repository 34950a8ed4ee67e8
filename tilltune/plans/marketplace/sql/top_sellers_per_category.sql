WITH sellers AS (
    SELECT product_category, placed_month, seller_id, sum(coalesce(price, 0)) AS total_price,
           count(*) AS num_sold, sum(total_price) OVER (PARTITION BY product_category, placed_month) AS market
    FROM delivered_sales
    GROUP BY product_category, placed_month, seller_id
)
SELECT product_category, placed_month, row_number() OVER best_first::INT AS seller_rank, seller_id,
       total_price, num_sold, total_price::DOUBLE / nullif(market, 0)::DOUBLE AS gmv_share
FROM sellers
WHERE seller_id IS NOT NULL
WINDOW best_first AS (PARTITION BY product_category, placed_month ORDER BY total_price DESC, seller_id)
QUALIFY seller_rank <= 3
