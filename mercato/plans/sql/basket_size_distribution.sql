-- Orders and share of paid revenue per number of staged lines.
, agg AS (SELECT item_count, count(*) AS orders, sum(total_paid) AS revenue FROM fact_orders GROUP BY item_count),
t AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS pc, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS wc FROM agg)
SELECT item_count, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN wc <> 0 THEN try_cast(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(5,2)) END AS revenue_share_pct
FROM t
