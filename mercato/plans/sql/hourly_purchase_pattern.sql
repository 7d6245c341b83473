-- Orders and paid revenue per hour of purchase.
SELECT CAST(hour(purchase_ts) AS INTEGER) AS hour, count(*) AS orders, CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
FROM fact_orders WHERE purchase_ts IS NOT NULL GROUP BY 1
