-- People whose single delivered order was 30 to 60 whole days before the newest purchase (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
d AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
),
one AS (
    SELECT customer_unique_id, MAX(order_id) AS order_id, MAX(order_purchase_timestamp) AS order_purchase_timestamp
    FROM d GROUP BY customer_unique_id HAVING COUNT(DISTINCT order_id) = 1
),
x AS (
    SELECT *, CAST(date_sub('day', order_purchase_timestamp, (SELECT MAX(order_purchase_timestamp) FROM o)) AS INTEGER)
        AS days_since_order
    FROM one
)
SELECT customer_unique_id, order_id, order_purchase_timestamp, days_since_order
FROM x WHERE days_since_order BETWEEN 30 AND 60
