-- Mean score and low-score share per English category, each order once per category.
, pairs AS (
    SELECT DISTINCT p.product_category_name_en AS product_category, l.order_id
    FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
), agg AS (
    SELECT pr.product_category, count(*) AS reviewed_orders,
           CAST(sum(f.review_score) // count(f.review_score) AS INTEGER) AS avg_review_score,
           count(*) FILTER (WHERE f.review_score IN (1, 2)) AS low
    FROM pairs pr JOIN fact_orders f ON f.order_id = pr.order_id
    WHERE f.review_score IS NOT NULL GROUP BY pr.product_category
)
SELECT product_category, reviewed_orders, avg_review_score,
       CASE WHEN reviewed_orders > 0 THEN try_cast((20000 * low + reviewed_orders) // (2 * reviewed_orders) * 0.01 AS DECIMAL(5,2)) END AS low_score_pct
FROM agg
