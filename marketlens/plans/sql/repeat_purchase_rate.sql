-- People with a delivered order, those with two or more, and the share in percent (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
pp AS (
    SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS n
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
    GROUP BY c.customer_unique_id
),
t AS (SELECT CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS r, CAST(COUNT(*) AS BIGINT) AS total FROM pp)
SELECT r AS repeat_customers, total AS total_customers,
    CASE WHEN total = 0 THEN NULL
         ELSE CAST(((2 * r * 10000 + total) // (2 * total)) / 100 AS DECIMAL(38,2)) END AS repeat_purchase_rate_pct
FROM t
