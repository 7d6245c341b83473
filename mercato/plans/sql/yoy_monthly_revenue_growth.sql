-- Monthly paid revenue against the same month a year earlier.
, m AS (
    SELECT d.year, d.month, sum(f.total_paid) AS revenue
    FROM fact_orders f JOIN dim_dates d ON d.date = f.purchase_date GROUP BY 1, 2
), j AS (
    SELECT a.year, a.month, a.revenue, b.revenue AS prior,
           CAST((a.revenue - b.revenue) * 100 AS HUGEINT) AS pc, CAST(b.revenue * 100 AS HUGEINT) AS wc
    FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
)
SELECT year, month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prior AS DECIMAL(38,2)) AS prior_year_revenue,
       CASE WHEN wc <> 0 THEN CAST(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(38,2)) END AS growth_pct
FROM j
