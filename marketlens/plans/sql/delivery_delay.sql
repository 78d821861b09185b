-- Whole days from estimated to actual delivery per order (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_id,
    CAST(date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS INTEGER) AS delivery_delay_days
FROM o
