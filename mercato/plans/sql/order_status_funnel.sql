-- Orders per purchase month and lower-cased status, with share of the month.
, agg AS (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
           lower(order_status) AS status, count(*) AS orders
    FROM fact_orders WHERE purchase_date IS NOT NULL GROUP BY 1, 2, 3
), t AS (SELECT *, sum(orders) OVER (PARTITION BY year, month) AS w FROM agg)
SELECT year, month, status, orders,
       CASE WHEN w > 0 THEN try_cast((20000 * orders + w) // (2 * w) * 0.01 AS DECIMAL(5,2)) END AS share_pct
FROM t
