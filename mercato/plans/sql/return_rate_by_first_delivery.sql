-- People who ordered again within 180 days, by how late their first order came.
, o AS (
    SELECT DISTINCT customer_unique_id, order_id, purchase_ts, purchase_date, delivery_delay_days FROM fact_orders
    WHERE customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
), f AS (
    SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) = 1
), p AS (
    SELECT f.delivery_delay_days AS d,
           EXISTS (SELECT 1 FROM o WHERE o.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
                   AND o.purchase_date <= f.purchase_date + 180) AS back
    FROM f WHERE f.purchase_date <= (SELECT max(purchase_date) FROM fact_orders) - 180
)
SELECT CASE WHEN d <= 0 THEN 'ON TIME/ EARLY' WHEN d <= 5 THEN '1-5 Days late' WHEN d <= 15 THEN '6-15 Days late'
            WHEN d > 15 THEN '15 + days late' END AS delay_bucket,
       count(*) AS people, count(*) FILTER (WHERE back) AS returned,
       CAST((20000 * count(*) FILTER (WHERE back) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5,2)) AS return_pct
FROM p GROUP BY 1
