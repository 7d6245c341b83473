-- A person's purchases, deliveries and reviews, split where more than 720 hours pass.
, reviewed AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id, trim(replace(review_creation_date, '"', ''), ' ') AS t
    FROM (SELECT DISTINCT * FROM stg_reviews)
),
events AS (
    SELECT customer_unique_id AS person, 'p' AS kind, purchase_ts AS happened FROM fact_orders
    UNION ALL SELECT customer_unique_id, 'd', delivered_customer_ts FROM fact_orders
    UNION ALL
    SELECT f.customer_unique_id, 'r',
           CASE WHEN regexp_full_match(r.t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(r.t, 'T', ' ') AS TIMESTAMP) END
    FROM reviewed r JOIN fact_orders f ON f.order_id = r.order_id
),
marked AS (
    SELECT *, coalesce(happened > lag(happened) OVER (PARTITION BY person ORDER BY happened) + INTERVAL 720 HOURS, true) AS apart
    FROM events WHERE happened IS NOT NULL AND person IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY person ORDER BY happened) AS n FROM marked)
SELECT person AS customer_unique_id, min(happened) AS session_start, max(happened) AS session_end, count(*) FILTER (WHERE kind = 'p') AS purchases,
       count(*) FILTER (WHERE kind = 'd') AS deliveries, count(*) FILTER (WHERE kind = 'r') AS reviews
FROM numbered GROUP BY person, n
