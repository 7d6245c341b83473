-- Lines, revenue and exact buyers at every level of total.
, sold AS (
    SELECT upper(c.state) AS state, p.product_category_name_en AS category, CAST(date_trunc('month', f.purchase_date) AS DATE) AS month,
           l.price, f.customer_unique_id
    FROM fact_item_lines l JOIN fact_orders f ON f.order_id = l.order_id
    LEFT JOIN dim_products p ON p.product_id = l.product_id LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
)
SELECT grouping(state) = 1 AS all_states, grouping(category) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       state, category, month, count(*) AS lines, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_unique_id) AS buyers
FROM sold GROUP BY CUBE (state, category, month)
