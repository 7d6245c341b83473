-- Lines handed to the carrier per seller and how many after the shipping limit.
, agg AS (
    SELECT s.seller_id, count(*) AS dispatched_lines,
           count(*) FILTER (WHERE f.delivered_carrier_ts > l.shipping_limit_ts) AS late_dispatch_lines
    FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
    JOIN fact_orders f ON f.order_id = l.order_id
    WHERE l.shipping_limit_ts IS NOT NULL AND f.delivered_carrier_ts IS NOT NULL
    GROUP BY s.seller_id
)
SELECT seller_id, dispatched_lines, late_dispatch_lines,
       try_cast((20000 * late_dispatch_lines + dispatched_lines) // (2 * dispatched_lines) * 0.01 AS DECIMAL(5,2)) AS late_dispatch_pct
FROM agg
