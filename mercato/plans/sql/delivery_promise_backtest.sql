-- The 95 % quantile of earlier deliveries per state, tested on each month's orders.
, base AS (
    SELECT CAST(date_trunc('month', f.purchase_date) AS DATE) AS month, upper(c.state) AS state, f.delivered_date, f.delivery_days,
           date_diff('day', f.purchase_date, CAST(f.estimated_delivery_ts AS DATE)) AS promised,
           f.delivered_date > CAST(f.estimated_delivery_ts AS DATE) AS broken
    FROM fact_orders f LEFT JOIN dim_customers c USING (customer_unique_id)
    WHERE lower(f.order_status) = 'delivered' AND f.purchase_date IS NOT NULL AND f.delivered_date IS NOT NULL
      AND f.estimated_delivery_ts IS NOT NULL
),
history AS (
    SELECT m.month, m.state, h.delivery_days, count(*) OVER (PARTITION BY m.month, m.state ORDER BY h.delivery_days) AS within,
           count(*) OVER (PARTITION BY m.month, m.state) AS n
    FROM (SELECT DISTINCT month, state FROM base) m JOIN base h ON h.state IS NOT DISTINCT FROM m.state AND h.delivered_date < m.month
),
promise AS (
    SELECT month, state, max(n) AS n, min(delivery_days) FILTER (WHERE 100 * within >= 95 * n) AS days FROM history GROUP BY month, state
)
SELECT b.month, b.state, count(*) AS orders, coalesce(max(p.n), 0) AS history_orders, max(p.days) AS promise_days,
       CASE WHEN max(p.days) IS NOT NULL THEN count(*) FILTER (WHERE b.delivery_days > p.days) END AS late_orders,
       CAST(CAST(sign(sum(b.promised)) * ((200 * abs(sum(b.promised)) + count(*)) // (2 * count(*))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(38,2)) AS old_promise_days,
       count(*) FILTER (WHERE b.broken) AS old_late_orders
FROM base b LEFT JOIN promise p ON p.month = b.month AND p.state IS NOT DISTINCT FROM b.state
GROUP BY b.month, b.state
