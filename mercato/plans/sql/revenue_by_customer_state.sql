-- Orders, people and paid revenue per customer state.
SELECT c.state, count(*) AS orders, count(DISTINCT f.customer_unique_id) AS customers,
       CAST(sum(f.total_paid) AS DECIMAL(38,2)) AS revenue
FROM fact_orders f LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
GROUP BY c.state ORDER BY revenue DESC NULLS LAST
