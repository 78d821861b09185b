-- The eleven data-quality checks with their violation counts (DuckDB).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM products),
s AS (SELECT DISTINCT * FROM sellers),
pay AS (SELECT DISTINCT * FROM payments),
rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1),
counts AS (
    SELECT 'dq_orphan_orders' AS check_name, (SELECT COUNT(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = o.customer_id)) AS v
    UNION ALL SELECT 'dq_orphan_item_products', (SELECT COUNT(*) FROM i WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_id = i.product_id))
    UNION ALL SELECT 'dq_orphan_item_sellers', (SELECT COUNT(*) FROM i WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.seller_id = i.seller_id))
    UNION ALL SELECT 'dq_orphan_payments', (SELECT COUNT(*) FROM pay WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = pay.order_id))
    UNION ALL SELECT 'dq_orphan_reviews', (SELECT COUNT(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = r.order_id))
    UNION ALL SELECT 'dq_duplicate_orders', (SELECT COUNT(*) FROM (SELECT order_id FROM o GROUP BY order_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'dq_nonpositive_prices', (SELECT COUNT(*) FROM i WHERE price <= 0)
    UNION ALL SELECT 'dq_negative_payments', (SELECT COUNT(*) FROM pay WHERE payment_value < 0)
    UNION ALL SELECT 'dq_delivered_before_purchase', (SELECT COUNT(*) FROM o WHERE order_delivered_customer_date < order_purchase_timestamp)
    UNION ALL SELECT 'dq_review_score_range', (SELECT COUNT(*) FROM r WHERE review_score < 1 OR review_score > 5)
    UNION ALL SELECT 'dq_missing_purchase_time', (SELECT COUNT(*) FROM o WHERE order_purchase_timestamp IS NULL)
)
SELECT check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM counts
