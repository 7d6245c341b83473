-- Per person: orders, total paid, mean order value and active span.
, paid AS (
    SELECT customer_unique_id, sum(total_paid) AS total_paid, count(total_paid) AS n
    FROM fact_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_unique_id, c.total_orders, CAST(p.total_paid AS DECIMAL(38,2)) AS total_paid,
       CASE WHEN p.n > 0 THEN CAST(sign(CAST(p.total_paid * 100 AS HUGEINT)) * ((2 * abs(CAST(p.total_paid * 100 AS HUGEINT)) + p.n) // (2 * p.n)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value,
       c.first_order_date, c.last_order_date,
       CAST(date_diff('day', c.first_order_date, c.last_order_date) AS INTEGER) AS active_days
FROM dim_customers c LEFT JOIN paid p ON p.customer_unique_id = c.customer_unique_id
