-- The 15 English categories with the highest item revenue over all orders (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT * FROM products),
t AS (SELECT DISTINCT * FROM product_category_name_translation),
tc AS (
    SELECT product_category_name, product_category_name_english FROM t
    UNION ALL
    SELECT DISTINCT product_category_name, product_category_name FROM pr
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM t)
),
l AS (
    SELECT i.*, tc.product_category_name_english AS category
    FROM i JOIN pr ON i.product_id = pr.product_id JOIN tc ON pr.product_category_name = tc.product_category_name
)
SELECT category, CAST(SUM(price) AS DECIMAL(20,2)) AS category_revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS num_orders
FROM l GROUP BY category
ORDER BY category_revenue DESC NULLS FIRST, category ASC
LIMIT 15
