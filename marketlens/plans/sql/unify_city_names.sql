-- Cities with the rows of all their spellings; accents, capitals and spaces make no difference (DuckDB).
WITH n AS (
    SELECT customer_city AS name, 1 AS c, 0 AS s, 0 AS g FROM (SELECT DISTINCT * FROM customers)
    UNION ALL SELECT seller_city, 0, 1, 0 FROM (SELECT DISTINCT * FROM sellers)
    UNION ALL SELECT geolocation_city, 0, 0, 1 FROM (SELECT DISTINCT * FROM geolocation)
),
t AS (SELECT *, trim(regexp_replace(name, '\s+', ' ', 'g')) AS spelling FROM n WHERE trim(regexp_replace(name, '\s+', ' ', 'g')) <> ''),
k AS (SELECT *, strip_accents(lower(spelling)) AS key FROM t),
u AS (SELECT key, spelling, row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, spelling) AS place FROM k GROUP BY key, spelling)
SELECT u.spelling AS city, count(DISTINCT name) AS spellings, sum(c) AS customer_rows, sum(s) AS seller_rows, sum(g) AS geolocation_rows
FROM k JOIN u ON k.key = u.key AND u.place = 1 GROUP BY u.spelling
