-- Reviews, answered reviews and mean whole days to answer per score (DuckDB).
WITH rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1),
d AS (SELECT review_score, date_sub('day', review_creation_date, review_answer_timestamp) AS days FROM r)
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS num_reviews, CAST(COUNT(days) AS BIGINT) AS num_answered,
    CASE WHEN COUNT(days) = 0 THEN NULL
         ELSE CAST(sign(SUM(days)) * ((2 * abs(SUM(days)) * 100 + COUNT(days)) // (2 * COUNT(days))) / 100 AS DECIMAL(38,2)) END
        AS avg_days_to_answer
FROM d GROUP BY review_score
ORDER BY review_score ASC NULLS LAST
