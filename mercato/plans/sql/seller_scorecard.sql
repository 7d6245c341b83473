-- Seller scorecard counting late and undelivered lines over distinct delivered orders.
, j AS (
    SELECT s.seller_id, l.order_id, f.delivered_date, f.estimated_delivery_ts,
           lower(f.order_status) = 'delivered' AS delivered
    FROM fact_item_lines l
    JOIN fact_orders f ON f.order_id = l.order_id
    JOIN dim_sellers s ON s.seller_id = l.seller_id
), agg AS (
    SELECT seller_id, count(DISTINCT order_id) AS total_orders,
           sum(CASE WHEN delivered AND CAST(delivered_date AS TIMESTAMP) > estimated_delivery_ts THEN 1 ELSE 0 END) AS late_orders,
           count(DISTINCT CASE WHEN delivered THEN order_id END) AS delivered_orders,
           sum(CASE WHEN NOT delivered OR delivered_date IS NULL THEN 1 ELSE 0 END) AS undelivered_orders
    FROM j GROUP BY seller_id
)
SELECT seller_id, total_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CASE WHEN delivered_orders > 0 THEN try_cast((20000 * late_orders + delivered_orders) // (2 * delivered_orders) * 0.01 AS DECIMAL(5,2)) END
           AS late_delivery_pct,
       CAST(undelivered_orders AS BIGINT) AS undelivered_orders
FROM agg WHERE total_orders >= 50
ORDER BY late_delivery_pct DESC NULLS LAST, seller_id
