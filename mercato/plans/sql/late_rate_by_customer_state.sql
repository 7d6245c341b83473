-- Late rate and integer mean delay per customer state.
, agg AS (
    SELECT c.state, count(*) AS orders, count(*) FILTER (WHERE f.is_late_delivery) AS late_orders,
           CAST(CASE WHEN count(f.delivery_delay_days) > 0 THEN sum(f.delivery_delay_days) // count(f.delivery_delay_days) END AS INTEGER) AS avg_delay_days
    FROM fact_orders f LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
    WHERE f.is_late_delivery IS NOT NULL GROUP BY c.state
)
SELECT state, orders, late_orders,
       CASE WHEN orders > 0 THEN try_cast((20000 * late_orders + orders) // (2 * orders) * 0.01 AS DECIMAL(5,2)) END AS late_pct,
       avg_delay_days
FROM agg ORDER BY late_pct DESC NULLS LAST
