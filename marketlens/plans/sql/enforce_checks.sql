-- Rows breaking a declared value check, per rule, with the row's key as text (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM payments),
rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1)
SELECT 'order_items' AS table_name, 'price_nonnegative' AS rule, order_id || '|' || CAST(order_item_id AS VARCHAR) AS row_key FROM i WHERE price < 0
UNION ALL SELECT 'order_items', 'freight_nonnegative', order_id || '|' || CAST(order_item_id AS VARCHAR) FROM i WHERE freight_value < 0
UNION ALL SELECT 'payments', 'payment_nonnegative', order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM p WHERE payment_value < 0
UNION ALL SELECT 'reviews', 'score_range', review_id FROM r WHERE review_score < 1 OR review_score > 5
