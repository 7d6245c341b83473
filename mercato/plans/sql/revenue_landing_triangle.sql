-- Revenue of each purchase month known by the end of each later month.
, p AS (
    SELECT date_trunc('month', o.purchase_ts)::DATE AS purchase_month, greatest(o.loaded_at, y.loaded_at) AS landed, y.v
    FROM (SELECT order_id, min(purchase_ts) AS purchase_ts, min(loaded_at) AS loaded_at FROM o_typed
          WHERE purchase_ts IS NOT NULL GROUP BY order_id) o
    JOIN (SELECT trim(replace(order_id, '"', ''), ' ') AS order_id, loaded_at,
                 CASE WHEN regexp_full_match(trim(replace(payment_value, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN try_cast(trim(replace(payment_value, '"', ''), ' ') AS DECIMAL(18,2)) END AS v
          FROM stg_payments) y ON y.order_id = o.order_id
    WHERE y.v IS NOT NULL
), last AS (
    SELECT date_trunc('month', max(loaded_at))::DATE AS m
    FROM (SELECT loaded_at FROM stg_orders UNION ALL SELECT loaded_at FROM stg_payments)
), g AS (
    SELECT purchase_month, unnest(generate_series(purchase_month, greatest(m, purchase_month), INTERVAL 1 MONTH))::DATE AS as_of_month
    FROM (SELECT DISTINCT purchase_month FROM p), last
), k AS (
    SELECT g.purchase_month, g.as_of_month,
           coalesce(sum(v) FILTER (WHERE landed < g.as_of_month + INTERVAL 1 MONTH), 0) AS known, sum(v) AS final
    FROM g JOIN p ON p.purchase_month = g.purchase_month GROUP BY 1, 2
)
SELECT purchase_month, as_of_month, CAST(known AS DECIMAL(38,2)) AS known_revenue,
       CASE WHEN final <> 0 THEN CAST(CAST((20000 * CAST(known * 100 AS HUGEINT) + CAST(final * 100 AS HUGEINT))
            // (2 * CAST(final * 100 AS HUGEINT)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) END AS complete_pct
FROM k
