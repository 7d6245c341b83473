-- Active people per cohort (first purchase month) and months since.
, pm AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', purchase_date) AS order_month
    FROM fact_orders WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
), co AS (SELECT customer_unique_id, min(order_month) AS cohort_month FROM pm GROUP BY 1),
act AS (
    SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, pm.order_month) AS INTEGER) AS months_since, count(*) AS active_customers
    FROM pm JOIN co ON co.customer_unique_id = pm.customer_unique_id GROUP BY 1, 2
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since, a.active_customers, s.cohort_size,
       try_cast((20000 * a.active_customers + s.cohort_size) // (2 * s.cohort_size) * 0.01 AS DECIMAL(5,2)) AS retention_pct
FROM act a JOIN sizes s ON s.cohort_month = a.cohort_month
