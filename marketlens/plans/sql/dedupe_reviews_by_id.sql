-- The first review row per review id in file order (DuckDB).
WITH rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1)
SELECT * FROM r
