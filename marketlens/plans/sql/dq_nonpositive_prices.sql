-- Order lines priced at zero or less (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT order_id, product_id, price FROM i WHERE price <= 0
