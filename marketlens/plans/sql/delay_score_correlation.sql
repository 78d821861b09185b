-- Pearson correlation of whole-day delay and latest score over delivered orders (DuckDB).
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
b AS (SELECT CAST(delay AS DOUBLE) AS x, CAST(review_score AS DOUBLE) AS y FROM sc WHERE delay IS NOT NULL AND review_score IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS n,
    CASE WHEN COUNT(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM b
