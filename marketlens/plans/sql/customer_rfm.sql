-- Per person over delivered orders: last purchase, recency, orders and spend (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
iv AS (SELECT order_id, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
d AS (
    SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, iv.v
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN iv ON o.order_id = iv.order_id
    WHERE o.order_status = 'delivered'
),
rfm AS (
    SELECT customer_unique_id, MAX(order_purchase_timestamp) AS last_order_date,
        COUNT(DISTINCT order_id) AS frequency, SUM(v) AS monetary
    FROM d GROUP BY customer_unique_id
),
seg AS (
    SELECT customer_unique_id, last_order_date,
        CAST(date_sub('day', last_order_date, (SELECT MAX(order_purchase_timestamp) FROM o)) AS INTEGER) AS recency_days,
        CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(31,2)) AS monetary
    FROM rfm
),
s AS (
    SELECT *, CASE
        WHEN recency_days <= 90 AND frequency >= 2 THEN 'Loyal / Active'
        WHEN recency_days <= 90 AND frequency = 1 THEN 'New Customer'
        WHEN recency_days > 90 AND frequency >= 2 THEN 'At Risk'
        ELSE 'Churned' END AS customer_segment
    FROM seg
)
SELECT customer_unique_id, last_order_date, recency_days, frequency, monetary FROM seg
