-- Item revenue and distinct orders per English category.
SELECT p.product_category_name_en AS product_category, CAST(sum(l.price) AS DECIMAL(38,2)) AS category_revenue,
       count(DISTINCT l.order_id) AS orders
FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY category_revenue DESC NULLS LAST
