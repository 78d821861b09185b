-- Payments below zero (DuckDB).
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT order_id, payment_value FROM p WHERE payment_value < 0
