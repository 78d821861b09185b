-- Product categories with no translation row (DuckDB).
SELECT DISTINCT product_category_name FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM product_category_name_translation)
