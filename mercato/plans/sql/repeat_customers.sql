-- Share of people with more than one order.
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE total_orders > 1) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN try_cast((20000 * count(*) FILTER (WHERE total_orders > 1) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5,2)) END
           AS repeat_customer_pct
FROM dim_customers
