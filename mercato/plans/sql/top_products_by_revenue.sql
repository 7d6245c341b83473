-- The twenty products with the highest item revenue.
SELECT l.product_id, p.product_category_name_en, CAST(sum(l.price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders
FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
GROUP BY 1, 2 ORDER BY revenue DESC NULLS LAST, l.product_id, p.product_category_name_en NULLS FIRST LIMIT 20
