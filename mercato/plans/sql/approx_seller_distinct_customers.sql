-- Distinct people each seller has sold to (exact).
SELECT s.seller_id, count(DISTINCT f.customer_unique_id) AS customers
FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
JOIN fact_orders f ON f.order_id = l.order_id
WHERE f.customer_unique_id IS NOT NULL GROUP BY s.seller_id
