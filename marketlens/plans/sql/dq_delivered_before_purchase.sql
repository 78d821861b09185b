-- Orders delivered before they were bought (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date FROM o
WHERE order_delivered_customer_date < order_purchase_timestamp
