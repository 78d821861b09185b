-- Mean latest-review score and orders per delivery-delay bucket (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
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
sc AS (
    SELECT o.order_id,
        date_sub('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS delay, lr.review_score
    FROM o LEFT JOIN lr ON o.order_id = lr.order_id
    WHERE o.order_status = 'delivered'
),
b AS (
    SELECT *, CASE WHEN delay IS NULL THEN 'Not Delivered' WHEN delay <= -7 THEN 'Very Early (7+ days)'
        WHEN delay < 0 THEN 'Early' WHEN delay = 0 THEN 'On Time' ELSE 'Late' END AS delivery_bucket
    FROM sc
)
SELECT delivery_bucket, CASE WHEN COUNT(review_score) = 0 THEN NULL
         ELSE CAST(sign(SUM(review_score)) * ((2 * abs(SUM(review_score)) * 100 + COUNT(review_score)) // (2 * COUNT(review_score))) / 100 AS DECIMAL(38,2)) END AS avg_review_score, CAST(COUNT(*) AS BIGINT) AS num_orders
FROM b GROUP BY delivery_bucket ORDER BY avg_review_score DESC NULLS FIRST, delivery_bucket ASC
