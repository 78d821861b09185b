-- Order lines whose seller id is null or matches no seller (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items), s AS (SELECT DISTINCT * FROM sellers)
SELECT i.order_id, i.seller_id FROM i WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.seller_id = i.seller_id)
