-- Products with at least one percent of loaded lines, with their exact line counts.
, c AS (SELECT product_id, count(*) AS lines FROM fact_item_lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, lines FROM c WHERE lines >= 0.01 * (SELECT sum(lines) FROM c)
