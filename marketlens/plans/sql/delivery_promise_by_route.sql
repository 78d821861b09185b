-- Fewest days covering 90% of past orders per seller and customer state, by sorting all of them (DuckDB).
WITH o AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp
),
c AS (SELECT DISTINCT * FROM customers),
s AS (SELECT DISTINCT * FROM sellers),
r AS (SELECT DISTINCT i.order_id, s.seller_state FROM order_items i LEFT JOIN s ON i.seller_id = s.seller_id),
e AS (
    SELECT r.seller_state, c.customer_state,
        (date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) + 86399999999) // 86400000000 AS days,
        date_sub('day', o.order_purchase_timestamp, o.order_estimated_delivery_date) AS promised
    FROM o JOIN r ON o.order_id = r.order_id LEFT JOIN c ON o.customer_id = c.customer_id
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY days) AS place,
        COUNT(*) OVER (PARTITION BY seller_state, customer_state) AS n FROM e
)
SELECT seller_state, customer_state, COUNT(*) AS num_orders, MIN(CASE WHEN 10 * place >= 9 * n THEN days END) AS promise_days,
    CASE WHEN COUNT(promised) > 0 THEN CAST(sign(SUM(promised)) * ((2 * abs(SUM(promised)) * 100 + COUNT(promised)) // (2 * COUNT(promised))) / 100 AS DECIMAL(38,2)) END
        AS current_promise_days
FROM k GROUP BY seller_state, customer_state
