-- Orders whose payments do not equal the value of their lines (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM payments),
v AS (SELECT order_id, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
m AS (SELECT order_id, SUM(payment_value) AS m FROM p GROUP BY order_id)
SELECT o.order_id, o.order_status, v.v AS order_total_value, m.m AS total_payment_value, m.m - v.v AS difference
FROM o LEFT JOIN v ON o.order_id = v.order_id LEFT JOIN m ON o.order_id = m.order_id
WHERE v.v IS DISTINCT FROM m.m
