-- Warehouse key values carried by more than one candidate row.
, keys AS (
    SELECT 'dim.customers' AS table_name, coalesce(customer_unique_id, '') AS key_value FROM dim_customers
    UNION ALL SELECT 'dim.sellers', coalesce(seller_id, '') FROM dim_sellers
    UNION ALL SELECT 'dim.products', coalesce(product_id, '') FROM dim_products
    UNION ALL SELECT 'dim.dates', coalesce(CAST(date AS VARCHAR), '') FROM dim_dates
    UNION ALL SELECT 'fact.orders', coalesce(order_id, '') FROM fact_orders
    UNION ALL SELECT 'fact.item_lines', coalesce(order_id, '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), '') FROM fact_item_lines
    UNION ALL SELECT 'fact.order_customer', coalesce(order_id, '') FROM fact_orders
)
SELECT table_name, key_value, count(*) AS occurrences FROM keys GROUP BY 1, 2 HAVING count(*) > 1
