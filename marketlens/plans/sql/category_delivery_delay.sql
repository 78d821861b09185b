-- Delivered orders, mean whole-day delay and late share per English category (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT * FROM products),
t AS (SELECT DISTINCT * FROM product_category_name_translation),
tc AS (
    SELECT product_category_name, product_category_name_english FROM t
    UNION ALL
    SELECT DISTINCT product_category_name, product_category_name FROM pr
    WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM t)
),
oc AS (
    SELECT DISTINCT i.order_id, tc.product_category_name_english AS category
    FROM i JOIN pr ON i.product_id = pr.product_id JOIN tc ON pr.product_category_name = tc.product_category_name
),
d AS (
    SELECT oc.category, date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
    FROM o JOIN oc ON o.order_id = oc.order_id
    WHERE o.order_status = 'delivered'
)
SELECT category, CAST(COUNT(*) AS BIGINT) AS num_orders,
    CASE WHEN COUNT(delay) = 0 THEN NULL
         ELSE CAST(sign(SUM(delay)) * ((2 * abs(SUM(delay)) * 100 + COUNT(delay)) // (2 * COUNT(delay))) / 100 AS DECIMAL(38,2)) END
        AS avg_delivery_delay_days,
    CASE WHEN COUNT(delay) = 0 THEN NULL
         ELSE CAST(((2 * COUNT(*) FILTER (WHERE delay > 0) * 10000 + COUNT(delay)) // (2 * COUNT(delay))) / 100 AS DECIMAL(38,2)) END
        AS late_share_pct
FROM d GROUP BY category
ORDER BY avg_delivery_delay_days DESC NULLS LAST, category ASC
