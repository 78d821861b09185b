-- Reviews (first per id in file order) of no order (DuckDB).
WITH rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT r.order_id FROM r WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = r.order_id)
