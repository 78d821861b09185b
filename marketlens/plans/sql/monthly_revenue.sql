-- Delivered revenue per purchase month, previous row's revenue and % change (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
iv AS (SELECT order_id, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
m AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month, SUM(iv.v) AS revenue
    FROM o LEFT JOIN iv ON o.order_id = iv.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY 1
),
l AS (SELECT order_month, revenue, LAG(revenue) OVER (ORDER BY order_month ASC NULLS LAST) AS prev FROM m),
x AS (
    SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) * 10000 AS a, CAST(prev * 100 AS HUGEINT) AS b FROM l
)
SELECT
    order_month,
    CAST(revenue AS DECIMAL(31,2)) AS revenue,
    CAST(prev AS DECIMAL(31,2)) AS prev_month_revenue,
    CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
         ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) / 100 AS DECIMAL(38,2)) END
        AS pct_change_mom
FROM x
ORDER BY order_month ASC NULLS LAST
