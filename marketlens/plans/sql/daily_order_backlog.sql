-- Every order against every midnight: the last step before it names the stage (DuckDB).
WITH o AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE NOT coalesce(order_status IN ('canceled', 'unavailable')
        OR (order_status = 'delivered' AND order_delivered_customer_date IS NULL), false)
),
d AS (SELECT DISTINCT order_purchase_timestamp::DATE AS day FROM o WHERE order_purchase_timestamp IS NOT NULL),
s AS (
    SELECT d.day, o.order_estimated_delivery_date <= d.day::TIMESTAMP AS late,
        CASE WHEN o.order_delivered_customer_date < d.day + INTERVAL 1 DAY THEN 'done'
            WHEN o.order_delivered_carrier_date < d.day + INTERVAL 1 DAY THEN 'carrier'
            WHEN o.order_approved_at < d.day + INTERVAL 1 DAY THEN 'seller'
            WHEN o.order_purchase_timestamp < d.day + INTERVAL 1 DAY THEN 'approval' END AS stage
    FROM d CROSS JOIN o
)
SELECT day, count(*) FILTER (stage = 'approval') AS awaiting_approval, count(*) FILTER (stage = 'seller') AS with_seller,
    count(*) FILTER (stage = 'carrier') AS with_carrier, count(*) FILTER (stage IN ('approval', 'seller', 'carrier') AND late) AS overdue
FROM s GROUP BY day
