-- Orders and paid revenue per purchase weekday via the calendar dimension.
, agg AS (
    SELECT d.day_of_week, d.day_name, d.is_weekend, count(*) AS orders, sum(f.total_paid) AS revenue, count(f.total_paid) AS n
    FROM fact_orders f JOIN dim_dates d ON d.date = f.purchase_date GROUP BY 1, 2, 3
)
SELECT day_of_week, day_name, is_weekend, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN n > 0 THEN CAST(sign(CAST(revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + n) // (2 * n)) * 0.01 AS DECIMAL(38,2)) END AS avg_order_value
FROM agg
