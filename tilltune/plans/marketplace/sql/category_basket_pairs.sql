WITH baskets AS (
    SELECT order_id, product_category, count(*) OVER (PARTITION BY product_category) AS category_orders
    FROM (SELECT DISTINCT order_id, product_category FROM delivered_sales)
    WHERE product_category IS NOT NULL
)
SELECT a.product_category AS category_a, b.product_category AS category_b, count(*) AS orders_both,
       min(a.category_orders) AS orders_a, min(b.category_orders) AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_category < b.product_category
GROUP BY 1, 2
