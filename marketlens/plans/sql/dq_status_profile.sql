-- Orders per exact status text, largest first (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS order_count FROM o GROUP BY order_status ORDER BY order_count DESC, order_status ASC NULLS LAST
