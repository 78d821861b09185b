-- Mean score per seller over every (order line, review of its order) pair (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1),
ship AS (
    SELECT i.seller_id, COUNT(DISTINCT i.order_id) AS num_orders, SUM(i.price) AS total_revenue,
        COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late,
        COUNT(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL) AS shipped
    FROM i JOIN o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered'
    GROUP BY i.seller_id
),
ss AS (
    SELECT seller_id, CAST(num_orders AS BIGINT) AS num_orders, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
        CASE WHEN shipped = 0 THEN NULL
             ELSE CAST(((2 * late * 10000 + shipped) // (2 * shipped)) / 100 AS DECIMAL(38,2)) END AS late_shipment_rate_pct
    FROM ship
),
pairs AS (SELECT i.seller_id, r.review_score FROM i JOIN r ON i.order_id = r.order_id),
sr AS (
    SELECT seller_id,
        CASE WHEN COUNT(review_score) = 0 THEN NULL
             ELSE CAST(sign(SUM(review_score)) * ((2 * abs(SUM(review_score)) * 100 + COUNT(review_score)) // (2 * COUNT(review_score))) / 100 AS DECIMAL(38,2)) END
            AS avg_review_score
    FROM pairs GROUP BY seller_id
),
card AS (
    SELECT ss.seller_id, ss.num_orders, ss.total_revenue, ss.late_shipment_rate_pct, sr.avg_review_score
    FROM ss LEFT JOIN sr ON ss.seller_id = sr.seller_id
    WHERE ss.num_orders >= 5
)
SELECT seller_id, avg_review_score FROM sr
