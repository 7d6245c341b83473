-- Overlap counts of orders with every hour, by comparing each order with each hour.
, kept AS (
    SELECT purchase_ts AS p, delivered_carrier_ts AS c, delivered_customer_ts AS d FROM o_typed
    WHERE purchase_ts IS NOT NULL AND (delivered_customer_ts IS NULL OR delivered_customer_ts > purchase_ts)
      AND NOT (delivered_customer_ts IS NULL AND coalesce(lower(order_status), '') IN ('delivered', 'canceled', 'unavailable'))
),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(p)), date_trunc('hour', greatest(max(p), max(d))), INTERVAL 1 HOUR)) AS h FROM kept
),
counted AS (
    SELECT h, count(*) FILTER (WHERE p < h AND (d IS NULL OR d >= h)) AS under_way,
           count(*) FILTER (WHERE p < h AND (d IS NULL OR d >= h) AND c < h) AS with_carrier,
           count(*) FILTER (WHERE p >= h AND p < h + INTERVAL 1 HOUR) AS purchased,
           count(*) FILTER (WHERE d >= h AND d < h + INTERVAL 1 HOUR) AS delivered
    FROM hours, kept GROUP BY h
)
SELECT h AS hour_start, under_way - with_carrier AS with_seller, with_carrier, purchased, delivered FROM counted
