-- Sellers ranked by line revenue with the cumulative share of all seller revenue.
, r AS (
    SELECT s.seller_id, sum(l.price + l.freight_value) AS revenue
    FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id GROUP BY s.seller_id
    HAVING sum(l.price + l.freight_value) IS NOT NULL
), t AS (
    SELECT seller_id, row_number() OVER (ORDER BY revenue DESC, seller_id) AS seller_rank, revenue,
           CAST(sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS UNBOUNDED PRECEDING) * 100 AS HUGEINT) AS pc,
           CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS wc
    FROM r
)
SELECT seller_id, seller_rank, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN wc <> 0 THEN try_cast(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(5,2)) END AS cumulative_share_pct
FROM t
