-- Mean latest-review score and orders per English category of delivered orders (DuckDB).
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
i AS (SELECT DISTINCT * FROM order_items),
pr AS (SELECT DISTINCT * FROM products),
t AS (SELECT DISTINCT * FROM product_category_name_translation),
tc AS (
    SELECT product_category_name, product_category_name_english FROM t
    UNION ALL
    SELECT DISTINCT product_category_name, product_category_name FROM pr
    WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM t)
),
l AS (
    SELECT i.*, tc.product_category_name_english AS category
    FROM i JOIN pr ON i.product_id = pr.product_id JOIN tc ON pr.product_category_name = tc.product_category_name
),
oc AS (SELECT DISTINCT order_id, category FROM l),
j AS (SELECT sc.*, oc.category FROM sc JOIN oc ON sc.order_id = oc.order_id)
SELECT category, CASE WHEN COUNT(review_score) = 0 THEN NULL
         ELSE CAST(sign(SUM(review_score)) * ((2 * abs(SUM(review_score)) * 100 + COUNT(review_score)) // (2 * COUNT(review_score))) / 100 AS DECIMAL(38,2)) END AS avg_review_score, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS num_orders
FROM j GROUP BY category
ORDER BY avg_review_score DESC NULLS FIRST, category ASC NULLS LAST
