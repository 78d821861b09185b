-- Lines, price total and freight total per order (DuckDB).
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS num_items,
    CAST(SUM(price) AS DECIMAL(20,2)) AS total_item_price,
    CAST(SUM(freight_value) AS DECIMAL(20,2)) AS total_freight_value
FROM i GROUP BY order_id
