-- Orders with no purchase time (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id FROM o WHERE order_purchase_timestamp IS NULL
