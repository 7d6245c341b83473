-- Warehouse candidate tables computed from the staged extracts, in DuckDB SQL.
-- An independent statement of the load rules, used to test the Spark loads and
-- every report built on them.  The staged tables are views named stg_*.
-- Clean text: every double quote removed, spaces trimmed at both ends.
WITH
o_clean AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id,
           trim(replace(customer_id, '"', ''), ' ') AS customer_id,
           trim(replace(order_status, '"', ''), ' ') AS order_status,
           trim(replace(order_purchase_timestamp, '"', ''), ' ') AS t_purchase,
           trim(replace(order_approved_at, '"', ''), ' ') AS t_approved,
           trim(replace(order_delivered_carrier_date, '"', ''), ' ') AS t_carrier,
           trim(replace(order_delivered_customer_date, '"', ''), ' ') AS t_delivered,
           trim(replace(order_estimated_delivery_date, '"', ''), ' ') AS t_estimated,
           loaded_at
    FROM stg_orders
),
o_typed AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(t_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_purchase, 'T', ' ') AS TIMESTAMP) END AS purchase_ts,
           CASE WHEN regexp_full_match(t_approved, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_approved, 'T', ' ') AS TIMESTAMP) END AS approved_ts,
           CASE WHEN regexp_full_match(t_carrier, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_carrier, 'T', ' ') AS TIMESTAMP) END AS delivered_carrier_ts,
           CASE WHEN regexp_full_match(t_delivered, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_delivered, 'T', ' ') AS TIMESTAMP) END AS delivered_customer_ts,
           CASE WHEN regexp_full_match(t_estimated, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_estimated, 'T', ' ') AS TIMESTAMP) END AS estimated_delivery_ts,
           loaded_at
    FROM o_clean
),
person_map AS (
    SELECT DISTINCT trim(replace(customer_id, '"', ''), ' ') AS customer_id,
                    trim(replace(customer_unique_id, '"', ''), ' ') AS customer_unique_id
    FROM stg_customers
),
items_clean AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id,
           trim(replace(order_item_id, '"', ''), ' ') AS t_item,
           nullif(trim(replace(product_id, '"', ''), ' '), '') AS product_id,
           nullif(trim(replace(seller_id, '"', ''), ' '), '') AS seller_id,
           trim(replace(shipping_limit_date, '"', ''), ' ') AS t_ship,
           trim(replace(price, '"', ''), ' ') AS t_price,
           trim(replace(freight_value, '"', ''), ' ') AS t_freight
    FROM stg_order_items
),
items_typed AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(t_item, '[+-]?[0-9]+') THEN try_cast(t_item AS INTEGER) END AS order_item_id,
           product_id, seller_id,
           CASE WHEN regexp_full_match(t_ship, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_ship, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_ts,
           CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(t_price AS DECIMAL(18,2)) END AS price,
           CASE WHEN regexp_full_match(t_freight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(t_freight AS DECIMAL(18,2)) END AS freight_value
    FROM items_clean
),
line_totals AS (
    SELECT order_id, count(*) AS item_count, sum(price) AS items_value, sum(freight_value) AS freight_value
    FROM items_typed GROUP BY order_id
),
pay_clean AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id,
           lower(rtrim(replace(payment_type, '"', ''), ' ')) AS ptype,
           trim(replace(payment_installments, '"', ''), ' ') AS t_inst,
           trim(replace(payment_value, '"', ''), ' ') AS t_value
    FROM stg_payments
),
pay_typed AS (
    SELECT order_id, ptype,
           CASE WHEN regexp_full_match(t_inst, '[+-]?[0-9]+') THEN try_cast(t_inst AS INTEGER) END AS inst,
           CASE WHEN regexp_full_match(t_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN try_cast(t_value AS DECIMAL(18,2)) END AS value
    FROM pay_clean
),
payment_totals AS (
    SELECT order_id, sum(value) AS total_paid, count(*) AS payment_count, max(inst) AS max_installments,
           sum(CASE WHEN ptype = 'credit_card' THEN value ELSE 0 END) AS paid_credit_card,
           sum(CASE WHEN ptype = 'boleto' THEN value ELSE 0 END) AS paid_boleto,
           sum(CASE WHEN ptype = 'voucher' THEN value ELSE 0 END) AS paid_voucher,
           sum(CASE WHEN ptype = 'debit_card' THEN value ELSE 0 END) AS paid_debit_card
    FROM pay_typed GROUP BY order_id
),
rev_clean AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id,
           trim(replace(review_creation_date, '"', ''), ' ') AS t_created,
           trim(replace(review_score, '"', ''), ' ') AS t_score,
           nullif(trim(replace(review_comment_message, '"', ''), ' '), '') IS NOT NULL AS has_comment
    FROM stg_reviews
),
rev_typed AS (
    SELECT order_id, has_comment,
           CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_created, 'T', ' ') AS TIMESTAMP) END AS created_ts,
           CASE WHEN regexp_full_match(t_score, '[+-]?[0-9]+') THEN try_cast(t_score AS INTEGER) END AS score
    FROM rev_clean
),
latest_reviews AS (
    SELECT order_id, score AS review_score, has_comment AS has_review_comment
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY created_ts DESC NULLS LAST, score DESC NULLS LAST, has_comment DESC) AS rn
        FROM rev_typed
    ) WHERE rn = 1
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, pm.customer_unique_id, o.order_status,
           o.purchase_ts, o.approved_ts, o.delivered_carrier_ts, o.delivered_customer_ts,
           o.estimated_delivery_ts,
           CAST(o.purchase_ts AS DATE) AS purchase_date,
           CAST(o.delivered_customer_ts AS DATE) AS delivered_date,
           CAST(date_diff('day', CAST(o.purchase_ts AS DATE), CAST(o.delivered_customer_ts AS DATE)) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', CAST(o.estimated_delivery_ts AS DATE), CAST(o.delivered_customer_ts AS DATE)) AS INTEGER) AS delivery_delay_days,
           o.delivered_customer_ts > o.estimated_delivery_ts AS is_late_delivery,
           CAST(lt.item_count AS INTEGER) AS item_count,
           CAST(lt.items_value AS DECIMAL(18,2)) AS items_value,
           CAST(lt.freight_value AS DECIMAL(18,2)) AS freight_value,
           CAST(pt.total_paid AS DECIMAL(18,2)) AS total_paid,
           CAST(pt.payment_count AS INTEGER) AS payment_count,
           pt.max_installments,
           CAST(pt.paid_credit_card AS DECIMAL(18,2)) AS paid_credit_card,
           CAST(pt.paid_boleto AS DECIMAL(18,2)) AS paid_boleto,
           CAST(pt.paid_voucher AS DECIMAL(18,2)) AS paid_voucher,
           CAST(pt.paid_debit_card AS DECIMAL(18,2)) AS paid_debit_card,
           lr.review_score, lr.has_review_comment
    FROM o_typed o
    LEFT JOIN person_map pm ON pm.customer_id = o.customer_id
    LEFT JOIN line_totals lt ON lt.order_id = o.order_id
    LEFT JOIN payment_totals pt ON pt.order_id = o.order_id
    LEFT JOIN latest_reviews lr ON lr.order_id = o.order_id
),
c_clean AS (
    SELECT trim(replace(customer_id, '"', ''), ' ') AS customer_id,
           trim(replace(customer_unique_id, '"', ''), ' ') AS customer_unique_id,
           upper(trim(replace(customer_city, '"', ''), ' ')) AS city,
           trim(replace(customer_state, '"', ''), ' ') AS state,
           trim(replace(customer_zip_code_prefix, '"', ''), ' ') AS t_zip
    FROM stg_customers
),
dim_customers AS (
    SELECT c.customer_unique_id, max(c.city) AS city, max(c.state) AS state,
           max(CASE WHEN regexp_full_match(c.t_zip, '[+-]?[0-9]+') THEN try_cast(c.t_zip AS INTEGER) END) AS zipcode,
           min(CAST(o.purchase_ts AS DATE)) AS first_order_date,
           max(CAST(o.purchase_ts AS DATE)) AS last_order_date,
           CAST(count(DISTINCT o.order_id) AS INTEGER) AS total_orders
    FROM c_clean c LEFT JOIN o_typed o ON o.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
),
s_clean AS (
    SELECT trim(replace(seller_id, '"', ''), ' ') AS seller_id,
           upper(trim(replace(seller_city, '"', ''), ' ')) AS city,
           upper(trim(regexp_extract(trim(replace(seller_state, '"', ''), ' '), '[^,]*$'), ' ')) AS state,
           trim(replace(seller_zip_code_prefix, '"', ''), ' ') AS t_zip
    FROM stg_sellers
),
dim_sellers AS (
    SELECT DISTINCT seller_id, city, state,
           CASE WHEN regexp_full_match(t_zip, '[+-]?[0-9]+') THEN try_cast(t_zip AS INTEGER) END AS zipcode
    FROM s_clean
),
p_clean AS (
    SELECT trim(replace(product_id, '"', ''), ' ') AS product_id,
           nullif(trim(replace(product_category_name, '"', ''), ' '), '') AS product_category_name_pt,
           trim(replace(product_name_lenght, '"', ''), ' ') AS t_name,
           trim(replace(product_description_lenght, '"', ''), ' ') AS t_description,
           trim(replace(product_photos_qty, '"', ''), ' ') AS t_photos,
           trim(replace(product_weight_g, '"', ''), ' ') AS t_weight,
           trim(replace(product_length_cm, '"', ''), ' ') AS t_length,
           trim(replace(product_height_cm, '"', ''), ' ') AS t_height,
           trim(replace(product_width_cm, '"', ''), ' ') AS t_width
    FROM stg_products
),
tr_clean AS (
    SELECT trim(replace(product_category_name, '"', ''), ' ') AS pt,
           trim(replace(product_category_name_english, '"', ''), ' ') AS product_category_name_en
    FROM stg_translations
),
dim_products AS (
    SELECT p.product_id, p.product_category_name_pt, t.product_category_name_en,
           CASE WHEN regexp_full_match(p.t_name, '[+-]?[0-9]+') THEN try_cast(p.t_name AS INTEGER) END AS product_name_length,
           CASE WHEN regexp_full_match(p.t_description, '[+-]?[0-9]+') THEN try_cast(p.t_description AS INTEGER) END AS product_description_length,
           CASE WHEN regexp_full_match(p.t_photos, '[+-]?[0-9]+') THEN try_cast(p.t_photos AS INTEGER) END AS product_photos_qty,
           CASE WHEN regexp_full_match(p.t_weight, '[+-]?[0-9]+') THEN try_cast(p.t_weight AS INTEGER) END AS product_weight_g,
           CASE WHEN regexp_full_match(p.t_length, '[+-]?[0-9]+') THEN try_cast(p.t_length AS INTEGER) END AS product_length_cm,
           CASE WHEN regexp_full_match(p.t_height, '[+-]?[0-9]+') THEN try_cast(p.t_height AS INTEGER) END AS product_height_cm,
           CASE WHEN regexp_full_match(p.t_width, '[+-]?[0-9]+') THEN try_cast(p.t_width AS INTEGER) END AS product_width_cm
    FROM p_clean p LEFT JOIN tr_clean t ON t.pt = p.product_category_name_pt
),
fact_item_lines AS (
    SELECT * FROM items_typed WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
),
date_bounds AS (
    SELECT coalesce(least(coalesce(min(purchase_date), min(delivered_date)), coalesce(min(delivered_date), min(purchase_date))), DATE '2016-01-01') AS s,
           coalesce(greatest(coalesce(max(purchase_date), max(delivered_date)), coalesce(max(delivered_date), max(purchase_date))), DATE '2019-12-31') AS e
    FROM fact_orders
),
date_spine AS (
    SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM date_bounds
),
dim_dates AS (
    SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_sk, date,
           CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
           CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name,
           CAST(day(date) AS INTEGER) AS day_of_month, CAST(isodow(date) AS INTEGER) AS day_of_week,
           strftime(date, '%A') AS day_name, CAST(week(date) AS INTEGER) AS week_of_year,
           isodow(date) IN (6, 7) AS is_weekend
    FROM date_spine
)
