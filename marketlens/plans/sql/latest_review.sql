-- Score and creation date of each order's latest review (DuckDB).
WITH rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1)
SELECT order_id, review_score, review_creation_date FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY (review_creation_date IS NULL) DESC, review_creation_date DESC,
                 review_answer_timestamp DESC NULLS LAST, review_id DESC) AS k
    FROM r
) WHERE k = 1
