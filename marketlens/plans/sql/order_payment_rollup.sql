-- Amount paid, most installments and most frequent payment type per order (DuckDB).
WITH pay AS (SELECT DISTINCT * FROM payments),
t AS (SELECT order_id, payment_type, COUNT(*) AS n FROM pay WHERE payment_type IS NOT NULL GROUP BY 1, 2),
m AS (
    SELECT order_id, payment_type FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type ASC) AS k FROM t
    ) WHERE k = 1
),
a AS (
    SELECT order_id, SUM(payment_value) AS total_payment_value, MAX(payment_installments) AS max_installments
    FROM pay GROUP BY order_id
)
SELECT a.order_id, CAST(a.total_payment_value AS DECIMAL(20,2)) AS total_payment_value, a.max_installments, m.payment_type
FROM a LEFT JOIN m ON a.order_id = m.order_id
