-- Mean days from each returning person's first to second order, by a self-join of ranked orders.
, ranked AS (
    SELECT customer_unique_id, purchase_date,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts ASC NULLS FIRST, order_id) AS rn
    FROM fact_orders WHERE customer_unique_id IS NOT NULL
), gaps AS (
    SELECT date_diff('day', a.purchase_date, b.purchase_date) AS gap
    FROM ranked a JOIN ranked b ON a.customer_unique_id = b.customer_unique_id AND a.rn = 1 AND b.rn = 2
)
SELECT CAST(CASE WHEN count(gap) > 0 THEN sum(gap) // count(gap) END AS INTEGER) AS avg_days_to_second_order FROM gaps
