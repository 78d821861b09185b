-- Freight as a share of delivered order value per customer state (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
v AS (SELECT order_id, SUM(freight_value) AS f, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
s AS (
    SELECT c.customer_state, CAST(SUM(CASE WHEN v.v IS NOT NULL THEN v.f END) AS DECIMAL(30,2)) AS total_freight,
        CAST(SUM(v.v) AS DECIMAL(31,2)) AS total_value
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN v ON o.order_id = v.order_id GROUP BY c.customer_state
),
w AS (SELECT *, CAST(total_freight * 100 AS HUGEINT) AS fc, CAST(total_value * 100 AS HUGEINT) AS vc FROM s)
SELECT customer_state, total_freight, total_value,
    CASE WHEN vc <> 0 THEN CAST(sign(fc) * sign(vc) * ((2 * abs(fc) * 10000 + abs(vc)) // (2 * abs(vc))) / 100 AS DECIMAL(38,2)) END AS freight_share_pct
FROM w
