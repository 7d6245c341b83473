-- Rows left and erased per table when people without an order in the last 24 months go.
, people AS (
    SELECT customer_unique_id FROM dim_customers
    WHERE last_order_date < (SELECT CAST(max(purchase_date) - INTERVAL 24 MONTHS AS DATE) FROM fact_orders)
),
ids AS (SELECT DISTINCT customer_id FROM c_clean WHERE customer_unique_id IN (SELECT customer_unique_id FROM people)),
their_orders AS (SELECT order_id FROM o_clean WHERE customer_id IN (SELECT customer_id FROM ids)),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_unique_id IN (SELECT customer_unique_id FROM people)) AS k FROM c_clean),
d AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_unique_id IN (SELECT customer_unique_id FROM people)) AS k FROM dim_customers),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM their_orders)) AS k FROM o_clean),
r AS (
    SELECT count(*) AS n, count(*) FILTER (
        WHERE trim(replace(order_id, '"', ''), ' ') IN (SELECT order_id FROM their_orders)
          AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)) AS k
    FROM stg_reviews
)
SELECT 'stg_customers' AS table_name, n - k AS row_count, k AS erased_rows FROM c
UNION ALL SELECT 'dim.customers', n - k, k FROM d
UNION ALL SELECT unnest(['stg_orders', 'fact.orders', 'fact.order_customer']), n, k FROM o
UNION ALL SELECT 'stg_reviews', n, k FROM r
