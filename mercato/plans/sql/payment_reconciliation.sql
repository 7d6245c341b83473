-- Orders whose payments differ from line value plus freight.
, e AS (SELECT order_id, CAST(items_value + freight_value AS DECIMAL(38,2)) AS expected, total_paid FROM fact_orders)
SELECT order_id, expected, total_paid, CAST(total_paid - expected AS DECIMAL(38,2)) AS difference,
       CASE WHEN total_paid IS NULL THEN 'no_payment' WHEN expected IS NULL THEN 'no_lines'
            WHEN total_paid - expected > 0 THEN 'overpaid' ELSE 'underpaid' END AS issue
FROM e
WHERE NOT (expected IS NULL AND total_paid IS NULL) AND (expected IS NULL OR total_paid IS NULL OR expected <> total_paid)
