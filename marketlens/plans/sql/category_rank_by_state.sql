-- English categories ranked by delivered item revenue within each customer state (DuckDB).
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
),
o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT c.customer_state, l.category, SUM(l.price) AS rev
    FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
)
SELECT customer_state, category, CAST(rev AS DECIMAL(20,2)) AS category_revenue,
    CAST(RANK() OVER (PARTITION BY customer_state ORDER BY rev DESC NULLS LAST) AS INTEGER) AS category_rank
FROM g
