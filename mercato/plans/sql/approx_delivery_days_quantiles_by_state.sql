-- Delivery-day quantiles per customer state by exact rank ceil(q * n).
, r AS (
    SELECT c.state, f.delivery_days,
           row_number() OVER (PARTITION BY c.state ORDER BY f.delivery_days) AS pos,
           count(*) OVER (PARTITION BY c.state) AS n
    FROM fact_orders f LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
    WHERE lower(f.order_status) = 'delivered' AND f.delivery_days IS NOT NULL
)
SELECT state, max(n) AS orders,
       max(delivery_days) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_days,
       max(delivery_days) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_days,
       max(delivery_days) FILTER (WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_days
FROM r GROUP BY state
