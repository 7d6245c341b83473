-- Orders whose lines come from two or more sellers.
SELECT order_id, count(DISTINCT seller_id) AS sellers, count(*) AS lines, CAST(sum(price) AS DECIMAL(38,2)) AS items_value
FROM fact_item_lines GROUP BY order_id HAVING count(DISTINCT seller_id) >= 2
