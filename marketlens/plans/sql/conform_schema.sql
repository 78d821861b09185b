-- Values of the de-duplicated tables that do not fit their declared length or type (DuckDB).
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'too_long' AS rule, customer_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) WHERE length(customer_id) > 50 GROUP BY customer_id
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'too_long' AS rule, customer_unique_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) WHERE length(customer_unique_id) > 50 GROUP BY customer_unique_id
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'too_long' AS rule, customer_zip_code_prefix AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) WHERE length(customer_zip_code_prefix) > 10 GROUP BY customer_zip_code_prefix
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'too_long' AS rule, customer_city AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) WHERE length(customer_city) > 100 GROUP BY customer_city
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'too_long' AS rule, customer_state AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM customers) WHERE length(customer_state) > 5 GROUP BY customer_state
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'too_long' AS rule, seller_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM sellers) WHERE length(seller_id) > 50 GROUP BY seller_id
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'too_long' AS rule, seller_zip_code_prefix AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM sellers) WHERE length(seller_zip_code_prefix) > 10 GROUP BY seller_zip_code_prefix
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'too_long' AS rule, seller_city AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM sellers) WHERE length(seller_city) > 100 GROUP BY seller_city
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'too_long' AS rule, seller_state AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM sellers) WHERE length(seller_state) > 5 GROUP BY seller_state
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name' AS column_name, 'too_long' AS rule, product_category_name AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM product_category_name_translation) WHERE length(product_category_name) > 100 GROUP BY product_category_name
UNION ALL
SELECT 'product_category_name_translation' AS table_name, 'product_category_name_english' AS column_name, 'too_long' AS rule, product_category_name_english AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM product_category_name_translation) WHERE length(product_category_name_english) > 100 GROUP BY product_category_name_english
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, product_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM products) WHERE length(product_id) > 50 GROUP BY product_id
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'too_long' AS rule, product_category_name AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM products) WHERE length(product_category_name) > 100 GROUP BY product_category_name
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, order_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM shop_orders) WHERE length(order_id) > 50 GROUP BY order_id
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'too_long' AS rule, customer_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM shop_orders) WHERE length(customer_id) > 50 GROUP BY customer_id
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 'too_long' AS rule, order_status AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM shop_orders) WHERE length(order_status) > 20 GROUP BY order_status
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, order_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM order_items) WHERE length(order_id) > 50 GROUP BY order_id
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, product_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM order_items) WHERE length(product_id) > 50 GROUP BY product_id
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'too_long' AS rule, seller_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM order_items) WHERE length(seller_id) > 50 GROUP BY seller_id
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, order_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM payments) WHERE length(order_id) > 50 GROUP BY order_id
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, 'too_long' AS rule, payment_type AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM payments) WHERE length(payment_type) > 20 GROUP BY payment_type
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, 'too_long' AS rule, review_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM reviews) WHERE length(review_id) > 50 GROUP BY review_id
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, 'too_long' AS rule, order_id AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM reviews) WHERE length(order_id) > 50 GROUP BY order_id
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, 'too_long' AS rule, review_comment_title AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM reviews) WHERE length(review_comment_title) > 255 GROUP BY review_comment_title
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'too_long' AS rule, geolocation_zip_code_prefix AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM geolocation) WHERE length(geolocation_zip_code_prefix) > 10 GROUP BY geolocation_zip_code_prefix
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'too_long' AS rule, geolocation_city AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM geolocation) WHERE length(geolocation_city) > 100 GROUP BY geolocation_city
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'too_long' AS rule, geolocation_state AS bad_value, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM geolocation) WHERE length(geolocation_state) > 5 GROUP BY geolocation_state
UNION ALL
SELECT 'geolocation', 'geolocation_lat', CASE WHEN isnan(geolocation_lat) THEN 'unparsable' ELSE 'overflow' END, CAST(geolocation_lat AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM geolocation) WHERE geolocation_lat IS NOT NULL AND TRY_CAST(geolocation_lat AS DECIMAL(10,6)) IS NULL GROUP BY geolocation_lat
UNION ALL
SELECT 'geolocation', 'geolocation_lng', CASE WHEN isnan(geolocation_lng) THEN 'unparsable' ELSE 'overflow' END, CAST(geolocation_lng AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM geolocation) WHERE geolocation_lng IS NOT NULL AND TRY_CAST(geolocation_lng AS DECIMAL(10,6)) IS NULL GROUP BY geolocation_lng
