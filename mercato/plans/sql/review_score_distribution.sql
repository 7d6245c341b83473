-- Orders per latest review score and share among scored orders.
, agg AS (SELECT review_score, count(*) AS orders FROM fact_orders GROUP BY review_score),
t AS (SELECT *, sum(orders) FILTER (WHERE review_score IS NOT NULL) OVER () AS w FROM agg)
SELECT review_score, orders,
       CASE WHEN review_score IS NOT NULL AND w > 0 THEN try_cast((20000 * orders + w) // (2 * w) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM t ORDER BY review_score NULLS FIRST
