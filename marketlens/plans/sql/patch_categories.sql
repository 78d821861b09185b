-- The translation plus each missing product category mapped to itself (DuckDB).
WITH t AS (SELECT DISTINCT * FROM product_category_name_translation)
SELECT product_category_name, product_category_name_english FROM t
UNION ALL
SELECT DISTINCT product_category_name, product_category_name FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM t)
