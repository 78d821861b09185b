-- State performance rows that have both coordinates (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
iv AS (SELECT order_id, SUM(price) + SUM(freight_value) AS v FROM i GROUP BY order_id),
rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1),
lr AS (
    SELECT order_id, review_score FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC,
                     review_answer_timestamp DESC NULLS LAST, review_id DESC) AS k
        FROM r
    ) WHERE k = 1
),
po AS (
    SELECT o.order_id, c.customer_state, iv.v, lr.review_score,
        date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay
    FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN iv ON o.order_id = iv.order_id
    LEFT JOIN lr ON o.order_id = lr.order_id
    WHERE o.order_status = 'delivered'
),
sm AS (
    SELECT customer_state, CAST(SUM(v) AS DECIMAL(31,2)) AS revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS num_orders,
        CASE WHEN COUNT(delay) = 0 THEN NULL
             ELSE CAST(sign(SUM(delay)) * ((2 * abs(SUM(delay)) * 100 + COUNT(delay)) // (2 * COUNT(delay))) / 100 AS DECIMAL(38,2)) END
            AS avg_delivery_delay_days,
        CASE WHEN COUNT(review_score) = 0 THEN NULL
             ELSE CAST(sign(SUM(review_score)) * ((2 * abs(SUM(review_score)) * 100 + COUNT(review_score)) // (2 * COUNT(review_score))) / 100 AS DECIMAL(38,2)) END
            AS avg_review_score
    FROM po GROUP BY customer_state
),
g AS (SELECT DISTINCT * FROM geolocation),
gx AS (
    SELECT geolocation_state AS state, TRY_CAST(geolocation_lat AS DECIMAL(10,6)) AS lat, TRY_CAST(geolocation_lng AS DECIMAL(10,6)) AS lng
    FROM g
),
ce AS (
    SELECT state,
        CASE WHEN COUNT(lat) = 0 THEN NULL ELSE CAST(sign(SUM(lat)) * ((2 * abs(CAST(SUM(lat) * 1000000 AS HUGEINT)) + COUNT(lat)) // (2 * COUNT(lat))) / 1000000 AS DECIMAL(10,6)) END AS lat,
        CASE WHEN COUNT(lng) = 0 THEN NULL ELSE CAST(sign(SUM(lng)) * ((2 * abs(CAST(SUM(lng) * 1000000 AS HUGEINT)) + COUNT(lng)) // (2 * COUNT(lng))) / 1000000 AS DECIMAL(10,6)) END AS lng
    FROM gx GROUP BY state
)
SELECT sm.customer_state AS state, sm.revenue, sm.num_orders, sm.avg_delivery_delay_days, sm.avg_review_score, ce.lat, ce.lng
FROM sm JOIN ce ON sm.customer_state = ce.state
WHERE ce.lat IS NOT NULL AND ce.lng IS NOT NULL
ORDER BY sm.revenue DESC NULLS FIRST, sm.customer_state ASC NULLS LAST
