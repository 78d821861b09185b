-- Rows with a null in a required column, with the row's key as text (DuckDB).
WITH c AS (SELECT DISTINCT * FROM customers),
o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM payments)
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, COALESCE(customer_id, '') AS row_key FROM c WHERE customer_unique_id IS NULL
UNION ALL SELECT 'shop_orders', 'order_status', COALESCE(order_id, '') FROM o WHERE order_status IS NULL
UNION ALL SELECT 'order_items', 'order_item_id', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), '') FROM i WHERE order_item_id IS NULL
UNION ALL SELECT 'payments', 'payment_sequential', COALESCE(order_id, '') || '|' || COALESCE(CAST(payment_sequential AS VARCHAR), '') FROM p WHERE payment_sequential IS NULL
