-- Per returning person, the integer mean of gaps between consecutive orders (LAG over each person's orders).
, seq AS (
    SELECT customer_unique_id,
           date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts ASC NULLS FIRST, order_id), purchase_date) AS gap
    FROM fact_orders WHERE customer_unique_id IS NOT NULL
)
SELECT customer_unique_id, CAST(sum(gap) // count(gap) AS INTEGER) AS avg_days_between_orders
FROM seq WHERE gap IS NOT NULL GROUP BY customer_unique_id
