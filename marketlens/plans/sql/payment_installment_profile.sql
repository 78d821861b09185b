-- Payment rows of delivered orders per type and installments (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
pay AS (SELECT DISTINCT * FROM payments)
SELECT pay.payment_type, pay.payment_installments, CAST(COUNT(DISTINCT pay.order_id) AS BIGINT) AS num_orders,
    CAST(COUNT(*) AS BIGINT) AS num_payments, CAST(SUM(pay.payment_value) AS DECIMAL(20,2)) AS total_paid
FROM pay JOIN o ON pay.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
ORDER BY pay.payment_type ASC NULLS LAST, pay.payment_installments ASC NULLS LAST
