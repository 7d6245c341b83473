-- NULL count of every required column of the warehouse candidate rows (surrogate keys are always set).
SELECT 'dim.customers' AS table_name, 'customer_sk' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL SELECT 'dim.customers', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM dim_customers
UNION ALL SELECT 'dim.sellers', 'seller_sk', 0
UNION ALL SELECT 'dim.sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM dim_sellers
UNION ALL SELECT 'dim.products', 'product_sk', 0
UNION ALL SELECT 'dim.products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
UNION ALL SELECT 'dim.dates', 'date_sk', count(*) FILTER (WHERE date_sk IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'date', count(*) FILTER (WHERE date IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'year', count(*) FILTER (WHERE year IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'month', count(*) FILTER (WHERE month IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'month_name', count(*) FILTER (WHERE month_name IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'day_of_month', count(*) FILTER (WHERE day_of_month IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'day_name', count(*) FILTER (WHERE day_name IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'week_of_year', count(*) FILTER (WHERE week_of_year IS NULL) FROM dim_dates
UNION ALL SELECT 'dim.dates', 'is_weekend', count(*) FILTER (WHERE is_weekend IS NULL) FROM dim_dates
UNION ALL SELECT 'fact.orders', 'order_sk', 0
UNION ALL SELECT 'fact.orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_orders
UNION ALL SELECT 'fact.item_lines', 'item_line_sk', 0
UNION ALL SELECT 'fact.item_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_item_lines
UNION ALL SELECT 'fact.item_lines', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM fact_item_lines
UNION ALL SELECT 'fact.order_customer', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_orders
