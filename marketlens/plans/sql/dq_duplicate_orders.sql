-- Order ids on more than one de-duplicated order row (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS count FROM o GROUP BY order_id HAVING COUNT(*) > 1
