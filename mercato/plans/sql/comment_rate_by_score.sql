-- Share of reviewed orders whose latest review has a comment, per score.
, agg AS (
    SELECT review_score, count(*) AS orders, count(*) FILTER (WHERE has_review_comment) AS with_comment
    FROM fact_orders WHERE review_score IS NOT NULL GROUP BY review_score
)
SELECT review_score, orders, with_comment,
       CASE WHEN orders > 0 THEN try_cast((20000 * with_comment + orders) // (2 * orders) * 0.01 AS DECIMAL(5,2)) END AS comment_pct
FROM agg
