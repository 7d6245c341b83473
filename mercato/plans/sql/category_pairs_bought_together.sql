-- Pairs of English categories that share orders, with their lift over chance.
, oc AS (
    SELECT DISTINCT l.order_id, p.product_category_name_en AS category
    FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
    WHERE p.product_category_name_en IS NOT NULL
), per AS (SELECT category, count(*) AS orders FROM oc GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders,
       any_value(pa.orders) AS orders_a, any_value(pb.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM oc) AS DOUBLE)
           / (CAST(any_value(pa.orders) AS DOUBLE) * any_value(pb.orders)) AS lift
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
JOIN per pa ON pa.category = a.category JOIN per pb ON pb.category = b.category
GROUP BY 1, 2
