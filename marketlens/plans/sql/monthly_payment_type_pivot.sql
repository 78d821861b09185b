-- Amount paid on delivered orders per purchase month and payment type (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
pay AS (SELECT DISTINCT * FROM payments),
j AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month, pay.payment_type, pay.payment_value
    FROM pay JOIN o ON pay.order_id = o.order_id
    WHERE o.order_status = 'delivered'
)
SELECT order_month,
    CAST(SUM(payment_value) FILTER (WHERE payment_type = 'credit_card') AS DECIMAL(20,2)) AS credit_card,
    CAST(SUM(payment_value) FILTER (WHERE payment_type = 'boleto') AS DECIMAL(20,2)) AS boleto,
    CAST(SUM(payment_value) FILTER (WHERE payment_type = 'voucher') AS DECIMAL(20,2)) AS voucher,
    CAST(SUM(payment_value) FILTER (WHERE payment_type = 'debit_card') AS DECIMAL(20,2)) AS debit_card,
    CAST(SUM(payment_value) FILTER (WHERE payment_type = 'not_defined') AS DECIMAL(20,2)) AS not_defined
FROM j GROUP BY order_month ORDER BY order_month ASC NULLS LAST
