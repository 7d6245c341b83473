-- Per seller with at least 50 orders: mean score and low-score share of reviewed orders.
, pairs AS (
    SELECT DISTINCT s.seller_id, l.order_id FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
), agg AS (
    SELECT p.seller_id, count(*) AS orders, count(f.review_score) AS reviewed_orders,
           CAST(CASE WHEN count(f.review_score) > 0 THEN sum(f.review_score) // count(f.review_score) END AS INTEGER) AS avg_review_score,
           count(*) FILTER (WHERE f.review_score IN (1, 2)) AS low
    FROM pairs p JOIN fact_orders f ON f.order_id = p.order_id GROUP BY p.seller_id
)
SELECT seller_id, orders, reviewed_orders, avg_review_score,
       CASE WHEN reviewed_orders > 0 THEN try_cast((20000 * low + reviewed_orders) // (2 * reviewed_orders) * 0.01 AS DECIMAL(5,2)) END AS low_score_pct
FROM agg WHERE orders >= 50
