-- Payment rows of no order (DuckDB).
WITH p AS (SELECT DISTINCT * FROM payments), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT p.order_id FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = p.order_id)
