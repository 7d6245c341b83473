-- Delivered orders, mean delivery days, late orders and late rate per purchase month.
, agg AS (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
           count(*) AS delivered_orders,
           CAST(CASE WHEN count(delivery_days) > 0 THEN sum(delivery_days) // count(delivery_days) END AS INTEGER) AS avg_delivery_days,
           count(*) FILTER (WHERE delivered_date > CAST(estimated_delivery_ts AS DATE)) AS late_orders
    FROM fact_orders
    WHERE purchase_date IS NOT NULL AND lower(order_status) = 'delivered' AND delivered_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, month, delivered_orders, avg_delivery_days, late_orders,
       CASE WHEN delivered_orders > 0 THEN try_cast((20000 * late_orders + delivered_orders) // (2 * delivered_orders) * 0.01 AS DECIMAL(5,2)) END AS late_pct
FROM agg
