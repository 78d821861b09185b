-- Delivered lines, orders and mean delay per (seller state, customer state) pair (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
se AS (SELECT DISTINCT * FROM sellers),
j AS (
    SELECT se.seller_state, c.customer_state, i.order_id,
        date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
    FROM i JOIN o ON i.order_id = o.order_id
    LEFT JOIN se ON i.seller_id = se.seller_id
    LEFT JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
),
po AS (SELECT seller_state, customer_state, order_id, COUNT(*) AS n, MAX(delay) AS delay FROM j GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, CAST(SUM(n) AS BIGINT) AS num_lines, CAST(COUNT(*) AS BIGINT) AS num_orders,
    CASE WHEN COUNT(delay) = 0 THEN NULL
         ELSE CAST(sign(SUM(delay)) * ((2 * abs(SUM(delay)) * 100 + COUNT(delay)) // (2 * COUNT(delay))) / 100 AS DECIMAL(38,2)) END
        AS avg_delivery_delay_days
FROM po GROUP BY 1, 2
