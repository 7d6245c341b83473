-- Monthly orders and revenue of first orders, later orders and unknown buyers.
, firsts AS (
    SELECT arg_min(order_id, (purchase_ts, order_id)) AS first_order_id
    FROM fact_orders WHERE customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
       CASE WHEN customer_unique_id IS NULL THEN 'unknown'
            WHEN order_id IN (SELECT first_order_id FROM firsts) THEN 'new' ELSE 'returning' END AS buyer_type,
       count(*) AS orders, CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
FROM fact_orders WHERE purchase_date IS NOT NULL GROUP BY 1, 2, 3
