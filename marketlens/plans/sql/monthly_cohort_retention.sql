-- Active people per first-purchase cohort month and months since it (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
pm AS (
    SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM o JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
co AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM pm GROUP BY customer_unique_id)
SELECT co.cohort_month,
    CAST(date_diff('month', co.cohort_month, pm.month) AS INTEGER) AS months_since_first,
    CAST(COUNT(*) AS BIGINT) AS active_customers
FROM pm JOIN co ON pm.customer_unique_id = co.customer_unique_id
GROUP BY 1, 2
ORDER BY 1, 2
