-- Lines, orders, mean freight and delivery days per seller-state to customer-state route.
, j AS (
    SELECT s.state AS seller_state, c.state AS customer_state, l.order_id, l.freight_value, f.delivery_days
    FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
    JOIN fact_orders f ON f.order_id = l.order_id
    LEFT JOIN dim_customers c ON c.customer_unique_id = f.customer_unique_id
), agg AS (
    SELECT seller_state, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
           sum(freight_value) AS fs, count(freight_value) AS fn,
           CAST(CASE WHEN count(delivery_days) > 0 THEN sum(delivery_days) // count(delivery_days) END AS INTEGER) AS avg_delivery_days
    FROM j GROUP BY 1, 2
)
SELECT seller_state, customer_state, lines, orders,
       CASE WHEN fn > 0 THEN CAST(sign(CAST(fs * 100 AS HUGEINT)) * ((2 * abs(CAST(fs * 100 AS HUGEINT)) + fn) // (2 * fn)) * 0.01 AS DECIMAL(38,2)) END AS avg_freight,
       avg_delivery_days
FROM agg
