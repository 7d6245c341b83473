-- Lines and item revenue per seller and landing day.
, s AS (
    SELECT nullif(trim(replace(seller_id, '"', ''), ' '), '') AS seller_id, CAST(loaded_at AS DATE) AS landing_date,
           trim(replace(price, '"', ''), ' ') AS t_price, trim(replace(freight_value, '"', ''), ' ') AS t_freight
    FROM stg_order_items
), t AS (
    SELECT seller_id, landing_date,
           CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(t_price AS DECIMAL(18,2)) END AS price,
           CASE WHEN regexp_full_match(t_freight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(t_freight AS DECIMAL(18,2)) END AS freight_value
    FROM s WHERE seller_id IS NOT NULL
)
SELECT seller_id, landing_date, count(*) AS lines, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS revenue
FROM t GROUP BY 1, 2
