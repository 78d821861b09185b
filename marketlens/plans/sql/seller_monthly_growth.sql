-- Delivered item revenue per seller and month with the change from the previous active month (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
m AS (
    SELECT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
        SUM(i.price) AS revenue, COUNT(DISTINCT i.order_id) AS num_orders
    FROM i JOIN o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1, 2
),
l AS (SELECT *, LAG(revenue) OVER (PARTITION BY seller_id ORDER BY order_month ASC NULLS LAST) AS prev FROM m),
x AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) * 10000 AS a, CAST(prev * 100 AS HUGEINT) AS b FROM l)
SELECT seller_id, order_month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(num_orders AS BIGINT) AS num_orders,
    CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
    CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
         ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) / 100 AS DECIMAL(38,2)) END AS pct_change
FROM x
