-- Mean days per delivery stage, late against punctual orders per customer state (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
c AS (SELECT DISTINCT * FROM customers),
t AS (
    SELECT c.customer_state, date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) > 0 AS arrived_late,
        date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 86400e6 AS approval,
        date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) / 86400e6 AS handling,
        date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400e6 AS transit
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id
)
SELECT customer_state, arrived_late, COUNT(*) AS num_orders, AVG(approval) AS approval_days, AVG(handling) AS handling_days,
    AVG(transit) AS transit_days
FROM t WHERE arrived_late IS NOT NULL GROUP BY customer_state, arrived_late
