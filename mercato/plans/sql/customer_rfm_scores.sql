-- Recency, frequency and monetary values with quintile scores.
, spend AS (
    SELECT customer_unique_id, sum(total_paid) AS monetary FROM fact_orders
    WHERE customer_unique_id IS NOT NULL GROUP BY 1
), v AS (
    SELECT c.customer_unique_id,
           CAST(date_diff('day', c.last_order_date, (SELECT max(purchase_date) FROM fact_orders)) AS INTEGER) AS recency_days,
           c.total_orders AS frequency, CAST(coalesce(s.monetary, 0) AS DECIMAL(38,2)) AS monetary
    FROM dim_customers c LEFT JOIN spend s ON s.customer_unique_id = c.customer_unique_id
    WHERE c.last_order_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY recency_days ASC, customer_unique_id) AS pr,
              row_number() OVER (ORDER BY frequency DESC, customer_unique_id) AS pf,
              row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS pm,
              count(*) OVER () AS n
    FROM v
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(5 - (5 * (pr - 1)) // n AS INTEGER) AS r_score,
       CAST(5 - (5 * (pf - 1)) // n AS INTEGER) AS f_score,
       CAST(5 - (5 * (pm - 1)) // n AS INTEGER) AS m_score
FROM ranked
