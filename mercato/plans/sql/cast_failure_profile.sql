-- Per typed staged column: values missing, parsing and failing to parse.
, profile AS (
    SELECT 'stg_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE customer_zip_code_prefix IS NULL OR trim(replace(customer_zip_code_prefix, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (customer_zip_code_prefix IS NULL OR trim(replace(customer_zip_code_prefix, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(customer_zip_code_prefix, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(customer_zip_code_prefix, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (customer_zip_code_prefix IS NULL OR trim(replace(customer_zip_code_prefix, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(customer_zip_code_prefix, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(customer_zip_code_prefix, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_customers
    UNION ALL
    SELECT 'stg_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR trim(replace(order_purchase_timestamp, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_purchase_timestamp IS NULL OR trim(replace(order_purchase_timestamp, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_purchase_timestamp, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_purchase_timestamp, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_purchase_timestamp IS NULL OR trim(replace(order_purchase_timestamp, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_purchase_timestamp, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_purchase_timestamp, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders' AS table_name, 'order_approved_at' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE order_approved_at IS NULL OR trim(replace(order_approved_at, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_approved_at IS NULL OR trim(replace(order_approved_at, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_approved_at, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_approved_at, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_approved_at IS NULL OR trim(replace(order_approved_at, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_approved_at, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_approved_at, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR trim(replace(order_delivered_carrier_date, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_delivered_carrier_date IS NULL OR trim(replace(order_delivered_carrier_date, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_delivered_carrier_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_delivered_carrier_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_delivered_carrier_date IS NULL OR trim(replace(order_delivered_carrier_date, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_delivered_carrier_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_delivered_carrier_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR trim(replace(order_delivered_customer_date, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_delivered_customer_date IS NULL OR trim(replace(order_delivered_customer_date, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_delivered_customer_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_delivered_customer_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_delivered_customer_date IS NULL OR trim(replace(order_delivered_customer_date, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_delivered_customer_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_delivered_customer_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR trim(replace(order_estimated_delivery_date, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_estimated_delivery_date IS NULL OR trim(replace(order_estimated_delivery_date, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_estimated_delivery_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_estimated_delivery_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_estimated_delivery_date IS NULL OR trim(replace(order_estimated_delivery_date, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_estimated_delivery_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(order_estimated_delivery_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE order_item_id IS NULL OR trim(replace(order_item_id, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (order_item_id IS NULL OR trim(replace(order_item_id, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(order_item_id, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(order_item_id, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (order_item_id IS NULL OR trim(replace(order_item_id, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(order_item_id, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(order_item_id, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE shipping_limit_date IS NULL OR trim(replace(shipping_limit_date, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (shipping_limit_date IS NULL OR trim(replace(shipping_limit_date, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(shipping_limit_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(shipping_limit_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (shipping_limit_date IS NULL OR trim(replace(shipping_limit_date, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(shipping_limit_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(shipping_limit_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items' AS table_name, 'price' AS column_name, 'decimal(18,2)' AS target_type,
           count(*) FILTER (WHERE price IS NULL OR trim(replace(price, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (price IS NULL OR trim(replace(price, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(price, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(price, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (price IS NULL OR trim(replace(price, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(price, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(price, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed_count
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items' AS table_name, 'freight_value' AS column_name, 'decimal(18,2)' AS target_type,
           count(*) FILTER (WHERE freight_value IS NULL OR trim(replace(freight_value, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (freight_value IS NULL OR trim(replace(freight_value, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(freight_value, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(freight_value, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (freight_value IS NULL OR trim(replace(freight_value, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(freight_value, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(freight_value, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed_count
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_payments' AS table_name, 'payment_installments' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE payment_installments IS NULL OR trim(replace(payment_installments, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (payment_installments IS NULL OR trim(replace(payment_installments, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(payment_installments, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(payment_installments, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (payment_installments IS NULL OR trim(replace(payment_installments, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(payment_installments, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(payment_installments, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_payments
    UNION ALL
    SELECT 'stg_payments' AS table_name, 'payment_value' AS column_name, 'decimal(18,2)' AS target_type,
           count(*) FILTER (WHERE payment_value IS NULL OR trim(replace(payment_value, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (payment_value IS NULL OR trim(replace(payment_value, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(payment_value, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(payment_value, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (payment_value IS NULL OR trim(replace(payment_value, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(payment_value, '"', ''), ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND try_cast(trim(replace(payment_value, '"', ''), ' ') AS DECIMAL(18,2)) IS NOT NULL, false)) AS failed_count
    FROM stg_payments
    UNION ALL
    SELECT 'stg_reviews' AS table_name, 'review_score' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE review_score IS NULL OR trim(replace(review_score, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (review_score IS NULL OR trim(replace(review_score, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(review_score, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(review_score, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (review_score IS NULL OR trim(replace(review_score, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(review_score, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(review_score, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_reviews
    UNION ALL
    SELECT 'stg_reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp' AS target_type,
           count(*) FILTER (WHERE review_creation_date IS NULL OR trim(replace(review_creation_date, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (review_creation_date IS NULL OR trim(replace(review_creation_date, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(review_creation_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(review_creation_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (review_creation_date IS NULL OR trim(replace(review_creation_date, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(review_creation_date, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') AND try_cast(replace(trim(replace(review_creation_date, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS failed_count
    FROM stg_reviews
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_name_lenght' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_name_lenght IS NULL OR trim(replace(product_name_lenght, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_name_lenght IS NULL OR trim(replace(product_name_lenght, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_name_lenght, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_name_lenght, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_name_lenght IS NULL OR trim(replace(product_name_lenght, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_name_lenght, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_name_lenght, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_description_lenght' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_description_lenght IS NULL OR trim(replace(product_description_lenght, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_description_lenght IS NULL OR trim(replace(product_description_lenght, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_description_lenght, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_description_lenght, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_description_lenght IS NULL OR trim(replace(product_description_lenght, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_description_lenght, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_description_lenght, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_photos_qty' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_photos_qty IS NULL OR trim(replace(product_photos_qty, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_photos_qty IS NULL OR trim(replace(product_photos_qty, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_photos_qty, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_photos_qty, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_photos_qty IS NULL OR trim(replace(product_photos_qty, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_photos_qty, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_photos_qty, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_weight_g' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_weight_g IS NULL OR trim(replace(product_weight_g, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_weight_g IS NULL OR trim(replace(product_weight_g, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_weight_g, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_weight_g, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_weight_g IS NULL OR trim(replace(product_weight_g, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_weight_g, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_weight_g, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_length_cm' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_length_cm IS NULL OR trim(replace(product_length_cm, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_length_cm IS NULL OR trim(replace(product_length_cm, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_length_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_length_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_length_cm IS NULL OR trim(replace(product_length_cm, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_length_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_length_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_height_cm' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_height_cm IS NULL OR trim(replace(product_height_cm, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_height_cm IS NULL OR trim(replace(product_height_cm, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_height_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_height_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_height_cm IS NULL OR trim(replace(product_height_cm, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_height_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_height_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_products' AS table_name, 'product_width_cm' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE product_width_cm IS NULL OR trim(replace(product_width_cm, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (product_width_cm IS NULL OR trim(replace(product_width_cm, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(product_width_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_width_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (product_width_cm IS NULL OR trim(replace(product_width_cm, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(product_width_cm, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(product_width_cm, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_products
    UNION ALL
    SELECT 'stg_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'int' AS target_type,
           count(*) FILTER (WHERE seller_zip_code_prefix IS NULL OR trim(replace(seller_zip_code_prefix, '"', ''), ' ') = '') AS missing_count,
           count(*) FILTER (WHERE NOT (seller_zip_code_prefix IS NULL OR trim(replace(seller_zip_code_prefix, '"', ''), ' ') = '') AND (regexp_full_match(trim(replace(seller_zip_code_prefix, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(seller_zip_code_prefix, '"', ''), ' ') AS INTEGER) IS NOT NULL)) AS parsed_count,
           count(*) FILTER (WHERE NOT (seller_zip_code_prefix IS NULL OR trim(replace(seller_zip_code_prefix, '"', ''), ' ') = '') AND NOT coalesce(regexp_full_match(trim(replace(seller_zip_code_prefix, '"', ''), ' '), '[+-]?[0-9]+') AND try_cast(trim(replace(seller_zip_code_prefix, '"', ''), ' ') AS INTEGER) IS NOT NULL, false)) AS failed_count
    FROM stg_sellers
)
SELECT * FROM profile
