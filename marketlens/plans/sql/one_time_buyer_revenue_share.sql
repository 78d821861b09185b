-- Delivered revenue of one-order people, total delivered revenue and the share (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
iv AS (SELECT order_id, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
pp AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n, SUM(iv.v) AS v
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN iv ON o.order_id = iv.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_unique_id
),
t AS (
    SELECT COALESCE(SUM(v) FILTER (WHERE n = 1), 0) AS one_time, COALESCE(SUM(v), 0) AS total FROM pp
),
x AS (SELECT *, CAST(one_time * 100 AS HUGEINT) * 10000 AS a, CAST(total * 100 AS HUGEINT) AS b FROM t)
SELECT CAST(one_time AS DECIMAL(38,2)) AS one_time_revenue, CAST(total AS DECIMAL(38,2)) AS total_revenue,
    CASE WHEN b = 0 THEN NULL
         ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) / 100 AS DECIMAL(38,2)) END
        AS one_time_share_pct
FROM x
