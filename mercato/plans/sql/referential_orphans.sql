-- Rows whose clean ids (empty as NULL) point at nothing.
, ids_orders AS (SELECT DISTINCT nullif(trim(replace(order_id, '"', ''), ' '), '') AS id FROM stg_orders),
ids_customers AS (SELECT DISTINCT nullif(trim(replace(customer_id, '"', ''), ' '), '') AS id FROM stg_customers),
ids_products AS (SELECT DISTINCT nullif(trim(replace(product_id, '"', ''), ' '), '') AS id FROM stg_products),
ids_sellers AS (SELECT DISTINCT nullif(trim(replace(seller_id, '"', ''), ' '), '') AS id FROM stg_sellers),
ids_order_customers AS (SELECT DISTINCT nullif(trim(replace(customer_id, '"', ''), ' '), '') AS id FROM stg_orders)
SELECT 'lines_without_order' AS check_name, count(*) AS row_count FROM stg_order_items
    WHERE nullif(trim(replace(order_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(order_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'lines_without_product', count(*) FROM stg_order_items
    WHERE nullif(trim(replace(product_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(product_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_products WHERE id IS NOT NULL)
UNION ALL SELECT 'lines_without_seller', count(*) FROM stg_order_items
    WHERE nullif(trim(replace(seller_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(seller_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_sellers WHERE id IS NOT NULL)
UNION ALL SELECT 'payments_without_order', count(*) FROM stg_payments
    WHERE nullif(trim(replace(order_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(order_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'reviews_without_order', count(*) FROM stg_reviews
    WHERE nullif(trim(replace(order_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(order_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'orders_without_customer', count(*) FROM stg_orders
    WHERE nullif(trim(replace(customer_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(customer_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_customers WHERE id IS NOT NULL)
UNION ALL SELECT 'customers_without_order', count(*) FROM stg_customers
    WHERE nullif(trim(replace(customer_id, '"', ''), ' '), '') IS NULL OR nullif(trim(replace(customer_id, '"', ''), ' '), '') NOT IN (SELECT id FROM ids_order_customers WHERE id IS NOT NULL)
