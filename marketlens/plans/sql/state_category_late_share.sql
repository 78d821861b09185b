-- Orders and share of late ones per customer state and English category (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
c AS (SELECT DISTINCT * FROM customers),
p AS (SELECT DISTINCT * FROM products WHERE product_category_name IS NOT NULL),
i AS (
    SELECT DISTINCT i.order_id, COALESCE(t.product_category_name_english, p.product_category_name) AS category
    FROM order_items i JOIN p ON i.product_id = p.product_id
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
),
e AS (
    SELECT c.customer_state, i.category, date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
    FROM o JOIN i ON o.order_id = i.order_id LEFT JOIN c ON o.customer_id = c.customer_id
),
s AS (
    SELECT customer_state, category, COUNT(*) AS num_orders, CAST(SUM(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
        COUNT(delay) AS n FROM e GROUP BY customer_state, category
)
SELECT customer_state, category, num_orders, late_orders,
    CASE WHEN n > 0 THEN CAST(((2 * late_orders * 10000 + n) // (2 * n)) / 100 AS DECIMAL(38,2)) END AS late_share_pct
FROM s
