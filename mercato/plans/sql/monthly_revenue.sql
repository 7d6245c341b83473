-- Revenue per purchase month, year-to-date total and 3-row moving mean (exact half-up rounding).
, monthly AS (
    SELECT d.year, d.month, d.month_name, sum(f.total_paid) AS revenue
    FROM fact_orders f JOIN dim_dates d ON d.date = f.purchase_date
    GROUP BY d.year, d.month, d.month_name
), framed AS (
    SELECT year, month, month_name, revenue,
           sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
           CAST(sum(revenue) OVER w3 * 100 AS HUGEINT) AS cents3,
           count(revenue) OVER w3 AS n3
    FROM monthly
    WINDOW w3 AS (PARTITION BY year ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year, month_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(running_total AS DECIMAL(38,2)) AS running_total,
       CASE WHEN n3 > 0 THEN CAST(CAST(sign(cents3) * ((2 * abs(cents3) * 10000 + n3) // (2 * n3)) AS DECIMAL(30,0)) * 0.000001 AS DECIMAL(38,6)) END
           AS rolling_3m_avg_revenue
FROM framed ORDER BY year, month
