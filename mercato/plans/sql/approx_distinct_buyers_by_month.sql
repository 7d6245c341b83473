-- Distinct people buying in each purchase month (exact).
SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
       count(DISTINCT customer_unique_id) AS buyers
FROM fact_orders WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
