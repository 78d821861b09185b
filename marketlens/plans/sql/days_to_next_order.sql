-- Whole days from each delivered order of a known person to that person's next one (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
d AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
),
n AS (
    SELECT *, LEAD(order_purchase_timestamp) OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id ASC) AS nxt
    FROM d
)
SELECT order_id, customer_unique_id, order_purchase_timestamp,
    CAST(date_sub('day', order_purchase_timestamp, nxt) AS INTEGER) AS days_to_next_order
FROM n
