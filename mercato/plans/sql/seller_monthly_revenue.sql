-- Monthly line revenue per seller with a running total over the seller's months.
, m AS (
    SELECT s.seller_id, CAST(year(f.purchase_date) AS INTEGER) AS year, CAST(month(f.purchase_date) AS INTEGER) AS month,
           sum(l.price + l.freight_value) AS revenue, count(*) AS lines, count(DISTINCT l.order_id) AS orders
    FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
    JOIN fact_orders f ON f.order_id = l.order_id
    WHERE f.purchase_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT seller_id, year, month, CAST(revenue AS DECIMAL(38,2)) AS revenue, lines, orders,
       CAST(sum(revenue) OVER (PARTITION BY seller_id ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total
FROM m
