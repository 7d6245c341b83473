-- Orders and order value per maximum installment count.
, agg AS (
    SELECT max_installments, count(*) AS orders, sum(total_paid) AS total_paid, count(total_paid) AS n
    FROM fact_orders GROUP BY max_installments
)
SELECT max_installments, orders, CAST(total_paid AS DECIMAL(38,2)) AS total_paid,
       CASE WHEN n > 0 THEN CAST(sign(CAST(total_paid * 100 AS HUGEINT)) * ((2 * abs(CAST(total_paid * 100 AS HUGEINT)) + n) // (2 * n)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value
FROM agg ORDER BY max_installments NULLS FIRST
