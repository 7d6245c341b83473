-- Per staged table: rows, distinct rows, repeated rows (raw values).
, counts AS (
    SELECT 'stg_customers' AS table_name, (SELECT count(*) FROM stg_customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customers)) AS distinct_rows
    UNION ALL
    SELECT 'stg_orders' AS table_name, (SELECT count(*) FROM stg_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_orders)) AS distinct_rows
    UNION ALL
    SELECT 'stg_order_items' AS table_name, (SELECT count(*) FROM stg_order_items) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_order_items)) AS distinct_rows
    UNION ALL
    SELECT 'stg_payments' AS table_name, (SELECT count(*) FROM stg_payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_payments)) AS distinct_rows
    UNION ALL
    SELECT 'stg_reviews' AS table_name, (SELECT count(*) FROM stg_reviews) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_reviews)) AS distinct_rows
    UNION ALL
    SELECT 'stg_products' AS table_name, (SELECT count(*) FROM stg_products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_products)) AS distinct_rows
    UNION ALL
    SELECT 'stg_translations' AS table_name, (SELECT count(*) FROM stg_translations) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_translations)) AS distinct_rows
    UNION ALL
    SELECT 'stg_sellers' AS table_name, (SELECT count(*) FROM stg_sellers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_sellers)) AS distinct_rows
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM counts
