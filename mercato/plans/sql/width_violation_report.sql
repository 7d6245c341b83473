-- Longest value and values longer than declared, per declared text width of the candidate rows.
, w AS (
    SELECT 'dim.customers' AS table_name, 'customer_unique_id' AS column_name, 50 AS width, customer_unique_id AS v FROM dim_customers
    UNION ALL SELECT 'dim.customers', 'city', 100, city FROM dim_customers
    UNION ALL SELECT 'dim.customers', 'state', 2, state FROM dim_customers
    UNION ALL SELECT 'dim.sellers', 'seller_id', 50, seller_id FROM dim_sellers
    UNION ALL SELECT 'dim.sellers', 'city', 100, city FROM dim_sellers
    UNION ALL SELECT 'dim.sellers', 'state', 2, state FROM dim_sellers
    UNION ALL SELECT 'dim.products', 'product_id', 50, product_id FROM dim_products
    UNION ALL SELECT 'dim.products', 'product_category_name_pt', 100, product_category_name_pt FROM dim_products
    UNION ALL SELECT 'dim.products', 'product_category_name_en', 100, product_category_name_en FROM dim_products
    UNION ALL SELECT 'dim.dates', 'month_name', 15, month_name FROM dim_dates
    UNION ALL SELECT 'dim.dates', 'day_name', 10, day_name FROM dim_dates
    UNION ALL SELECT 'fact.orders', 'order_id', 50, order_id FROM fact_orders
    UNION ALL SELECT 'fact.orders', 'customer_id', 50, customer_id FROM fact_orders
    UNION ALL SELECT 'fact.orders', 'customer_unique_id', 50, customer_unique_id FROM fact_orders
    UNION ALL SELECT 'fact.orders', 'order_status', 30, order_status FROM fact_orders
    UNION ALL SELECT 'fact.item_lines', 'order_id', 50, order_id FROM fact_item_lines
    UNION ALL SELECT 'fact.item_lines', 'product_id', 50, product_id FROM fact_item_lines
    UNION ALL SELECT 'fact.item_lines', 'seller_id', 50, seller_id FROM fact_item_lines
    UNION ALL SELECT 'fact.order_customer', 'order_id', 50, order_id FROM fact_orders
    UNION ALL SELECT 'fact.order_customer', 'customer_id', 50, customer_id FROM fact_orders
    UNION ALL SELECT 'fact.order_customer', 'customer_unique_id', 50, customer_unique_id FROM fact_orders
)
SELECT table_name, column_name, width, CAST(max(length(v)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE length(v) > width) AS over_count
FROM w GROUP BY table_name, column_name, width
