-- Rows, NULLs, blanks, distinct clean values and longest raw value per staged text column.
, long AS (
    SELECT 'stg_customers' AS table_name, column_name, v FROM stg_customers UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
    UNION ALL
    SELECT 'stg_orders' AS table_name, column_name, v FROM stg_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'stg_order_items' AS table_name, column_name, v FROM stg_order_items UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value))
    UNION ALL
    SELECT 'stg_payments' AS table_name, column_name, v FROM stg_payments UNPIVOT INCLUDE NULLS (v FOR column_name IN (order_id, payment_sequential, payment_type, payment_installments, payment_value))
    UNION ALL
    SELECT 'stg_reviews' AS table_name, column_name, v FROM stg_reviews UNPIVOT INCLUDE NULLS (v FOR column_name IN (review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp))
    UNION ALL
    SELECT 'stg_products' AS table_name, column_name, v FROM stg_products UNPIVOT INCLUDE NULLS (v FOR column_name IN (product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm))
    UNION ALL
    SELECT 'stg_translations' AS table_name, column_name, v FROM stg_translations UNPIVOT INCLUDE NULLS (v FOR column_name IN (product_category_name, product_category_name_english))
    UNION ALL
    SELECT 'stg_sellers' AS table_name, column_name, v FROM stg_sellers UNPIVOT INCLUDE NULLS (v FOR column_name IN (seller_id, seller_zip_code_prefix, seller_city, seller_state))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(replace(v, '"', ''), ' ') = '') AS blank_count,
       count(DISTINCT CASE WHEN trim(replace(v, '"', ''), ' ') <> '' THEN trim(replace(v, '"', ''), ' ') END) AS distinct_count,
       CAST(max(length(v)) AS INTEGER) AS max_length
FROM long GROUP BY table_name, column_name
