-- Order lines whose product id is null or matches no product (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items), p AS (SELECT DISTINCT * FROM products)
SELECT i.order_id, i.product_id FROM i WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = i.product_id)
