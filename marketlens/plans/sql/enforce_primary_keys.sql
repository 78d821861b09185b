-- Key values repeated or partly null in the eight keyed tables (DuckDB).
WITH rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1)
SELECT 'customers' AS table_name, COALESCE(customer_id, '') AS row_key, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'sellers', COALESCE(seller_id, ''), COUNT(*) FROM (SELECT DISTINCT * FROM sellers)
    GROUP BY seller_id HAVING COUNT(*) > 1 OR seller_id IS NULL
UNION ALL SELECT 'product_category_name_translation', COALESCE(product_category_name, ''), COUNT(*)
    FROM (SELECT DISTINCT * FROM product_category_name_translation)
    GROUP BY product_category_name HAVING COUNT(*) > 1 OR product_category_name IS NULL
UNION ALL SELECT 'products', COALESCE(product_id, ''), COUNT(*) FROM (SELECT DISTINCT * FROM products)
    GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'shop_orders', COALESCE(order_id, ''), COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)
    GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'order_items', COALESCE(order_id, '') || '|' || COALESCE(CAST(order_item_id AS VARCHAR), ''), COUNT(*)
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id, order_item_id HAVING COUNT(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
UNION ALL SELECT 'payments', COALESCE(order_id, '') || '|' || COALESCE(CAST(payment_sequential AS VARCHAR), ''), COUNT(*)
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY order_id, payment_sequential HAVING COUNT(*) > 1 OR order_id IS NULL OR payment_sequential IS NULL
UNION ALL SELECT 'reviews', COALESCE(review_id, ''), COUNT(*) FROM r GROUP BY review_id HAVING COUNT(*) > 1 OR review_id IS NULL
