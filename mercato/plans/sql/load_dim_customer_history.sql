-- Address versions per person, missing parts filled forwards, then backwards.
, addresses AS (
    SELECT trim(replace(customer_id, '"', ''), ' ') AS customer_id,
           max(trim(replace(customer_unique_id, '"', ''), ' ')) AS person,
           nullif(max(upper(nfc_normalize(trim(replace(customer_city, '"', ''), ' ')))), '') AS city,
           nullif(max(upper(trim(replace(customer_state, '"', ''), ' '))), '') AS state,
           max(CASE WHEN regexp_full_match(trim(replace(customer_zip_code_prefix, '"', ''), ' '), '[+-]?[0-9]+')
                    THEN try_cast(trim(replace(customer_zip_code_prefix, '"', ''), ' ') AS INTEGER) END) AS zipcode
    FROM stg_customers GROUP BY 1
),
known AS (
    SELECT a.person, o.purchase_ts, o.order_id,
           coalesce(last_value(a.city IGNORE NULLS) OVER past, first_value(a.city IGNORE NULLS) OVER next) AS city,
           coalesce(last_value(a.state IGNORE NULLS) OVER past, first_value(a.state IGNORE NULLS) OVER next) AS state,
           coalesce(last_value(a.zipcode IGNORE NULLS) OVER past, first_value(a.zipcode IGNORE NULLS) OVER next) AS zipcode
    FROM o_typed o JOIN addresses a USING (customer_id)
    WHERE o.purchase_ts IS NOT NULL AND a.person IS NOT NULL
    WINDOW past AS (PARTITION BY a.person ORDER BY o.purchase_ts, o.order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           next AS (PARTITION BY a.person ORDER BY o.purchase_ts, o.order_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
moves AS (
    SELECT *, row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w OR state IS DISTINCT FROM lag(state) OVER w
              OR zipcode IS DISTINCT FROM lag(zipcode) OVER w AS moved
    FROM known WINDOW w AS (PARTITION BY person ORDER BY purchase_ts, order_id)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE moved) OVER (PARTITION BY person ORDER BY purchase_ts, order_id ROWS UNBOUNDED PRECEDING) AS version
    FROM moves
),
periods AS (
    SELECT person, version, min(city) AS city, min(state) AS state, min(zipcode) AS zipcode, min(purchase_ts) AS valid_from, count(*) AS orders
    FROM numbered GROUP BY person, version
)
SELECT person AS customer_unique_id, CAST(version AS INTEGER) AS version, city, state, zipcode, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, orders
FROM periods WINDOW w AS (PARTITION BY person ORDER BY version)
