-- Integer mean delivery delay and review score per weight band, over lines.
SELECT CASE WHEN p.product_weight_g < 500 THEN 'LIGHT'
            WHEN p.product_weight_g > 500 AND p.product_weight_g < 2000 THEN 'MEDIUM'
            ELSE 'HEAVY' END AS weight_bucket,
       CAST(CASE WHEN count(f.delivery_delay_days) > 0 THEN sum(f.delivery_delay_days) // count(f.delivery_delay_days) END AS INTEGER) AS avg_delivery_days,
       CAST(CASE WHEN count(f.review_score) > 0 THEN sum(f.review_score) // count(f.review_score) END AS INTEGER) AS avg_review_score
FROM fact_item_lines l
JOIN dim_products p ON p.product_id = l.product_id
JOIN fact_orders f ON f.order_id = l.order_id
GROUP BY 1 ORDER BY avg_delivery_days DESC NULLS LAST
