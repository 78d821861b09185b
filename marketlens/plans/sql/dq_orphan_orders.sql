-- Orders whose customer id is null or matches no customer (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, o.customer_id FROM o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)
