-- Non-null references with no parent row, per dangling value (DuckDB).
WITH c AS (SELECT DISTINCT * FROM customers),
s AS (SELECT DISTINCT * FROM sellers),
t AS (SELECT DISTINCT * FROM product_category_name_translation),
p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
pay AS (SELECT DISTINCT * FROM payments),
rp AS (SELECT *, row_number() OVER () AS pos FROM reviews),
r AS (SELECT * EXCLUDE (pos, rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS rn FROM rp) WHERE rn = 1),
tc AS (SELECT product_category_name FROM t UNION SELECT product_category_name FROM p WHERE product_category_name IS NOT NULL),
refs AS (
    SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, customer_id AS value FROM o
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM i WHERE order_id NOT IN (SELECT order_id FROM o)
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM i
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p)
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM i
        WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM s)
    UNION ALL SELECT 'payments', 'order_id', order_id FROM pay WHERE order_id NOT IN (SELECT order_id FROM o)
    UNION ALL SELECT 'reviews', 'order_id', order_id FROM r WHERE order_id NOT IN (SELECT order_id FROM o)
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM p
        WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM tc)
)
SELECT table_name, column_name, value, CAST(COUNT(*) AS BIGINT) AS rows FROM refs GROUP BY 1, 2, 3
