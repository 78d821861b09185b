-- Late-shipment rate per seller within the three highest-revenue categories (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT * FROM products),
t AS (SELECT DISTINCT * FROM product_category_name_translation),
tc AS (
    SELECT product_category_name, product_category_name_english FROM t
    UNION ALL
    SELECT DISTINCT product_category_name, product_category_name FROM pr
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM t)
),
l AS (
    SELECT i.*, tc.product_category_name_english AS category
    FROM i JOIN pr ON i.product_id = pr.product_id JOIN tc ON pr.product_category_name = tc.product_category_name
),
o AS (SELECT DISTINCT * FROM shop_orders),
top3 AS (
    SELECT category FROM l GROUP BY category ORDER BY SUM(price) DESC NULLS FIRST, category ASC LIMIT 3
),
j AS (
    SELECT l.category, l.seller_id, l.shipping_limit_date, o.order_delivered_carrier_date AS carrier
    FROM l JOIN top3 ON l.category = top3.category JOIN o ON l.order_id = o.order_id
    WHERE o.order_status = 'delivered'
),
g AS (
    SELECT category, seller_id, COUNT(*) AS num_lines,
        COUNT(*) FILTER (WHERE carrier > shipping_limit_date) AS late,
        COUNT(*) FILTER (WHERE carrier IS NOT NULL) AS shipped
    FROM j GROUP BY 1, 2
)
SELECT category, seller_id, CAST(num_lines AS BIGINT) AS num_lines,
    CASE WHEN shipped = 0 THEN NULL
         ELSE CAST(((2 * late * 10000 + shipped) // (2 * shipped)) / 100 AS DECIMAL(38,2)) END AS late_shipment_rate_pct
FROM g
