-- Gap lookup for the person with the most orders (ties: smallest id).
, seq AS (
    SELECT customer_unique_id,
           date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts ASC NULLS FIRST, order_id), purchase_date) AS gap
    FROM fact_orders WHERE customer_unique_id IS NOT NULL
), target AS (
    SELECT customer_unique_id FROM fact_orders WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id LIMIT 1
)
SELECT customer_unique_id, CAST(sum(gap) // count(gap) AS INTEGER) AS avg_days_between_orders
FROM seq WHERE gap IS NOT NULL AND customer_unique_id IN (SELECT customer_unique_id FROM target)
GROUP BY customer_unique_id
