-- Rows read, repeats dropped and rows kept per raw table (DuckDB).
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS rows_loaded
FROM customers
UNION ALL
SELECT 'sellers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS rows_loaded
FROM sellers
UNION ALL
SELECT 'product_category_name_translation' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS BIGINT) AS rows_loaded
FROM product_category_name_translation
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS rows_loaded
FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS rows_loaded
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS rows_loaded
FROM order_items
UNION ALL
SELECT 'payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS rows_loaded
FROM payments
UNION ALL
SELECT 'reviews' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(DISTINCT review_id) FROM reviews) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(DISTINCT review_id) FROM reviews) AS BIGINT) AS rows_loaded
FROM reviews
UNION ALL
SELECT 'geolocation' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
    CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS rows_dropped,
    CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS rows_loaded
FROM geolocation
