-- Item revenue per English category and its share of all categorized revenue (DuckDB).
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
g AS (SELECT category, COALESCE(SUM(price), 0) AS rev FROM l GROUP BY category),
x AS (SELECT *, CAST(rev * 100 AS HUGEINT) * 10000 AS a, CAST((SELECT SUM(rev) FROM g) * 100 AS HUGEINT) AS b FROM g)
SELECT category, CAST(rev AS DECIMAL(20,2)) AS category_revenue,
    CASE WHEN b = 0 OR b IS NULL THEN NULL
         ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) / 100 AS DECIMAL(38,2)) END
        AS revenue_share_pct
FROM x
ORDER BY category_revenue DESC, category ASC
