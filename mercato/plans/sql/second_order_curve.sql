-- Kaplan-Meier estimate of returning, each step compared with all people of the year.
, numbered AS (
    SELECT customer_unique_id AS person, purchase_date, row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) AS nth
    FROM fact_orders WHERE customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
),
people AS (
    SELECT year(a.purchase_date) AS y, b.purchase_date IS NOT NULL AS back,
           date_diff('day', a.purchase_date, coalesce(b.purchase_date, (SELECT max(purchase_date) FROM fact_orders))) AS days
    FROM numbered a LEFT JOIN numbered b ON b.person = a.person AND b.nth = 2 WHERE a.nth = 1
),
steps AS (
    SELECT s.y, s.days, s.returned, (SELECT count(*) FROM people p WHERE p.y = s.y AND p.days >= s.days) AS at_risk
    FROM (SELECT y, days, count(*) AS returned FROM people WHERE back GROUP BY y, days) s
)
SELECT CAST(y AS INTEGER) AS first_year, CAST(days AS INTEGER) AS days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY y ORDER BY days) AS returned_share
FROM steps
