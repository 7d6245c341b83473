-- All pairs of a state's city names at most one typing error apart.
, places AS (
    SELECT DISTINCT 'c' AS kind, trim(replace(customer_unique_id, '"', ''), ' ') AS id, nfc_normalize(upper(trim(replace(customer_city, '"', ''), ' '))) AS city,
           upper(trim(regexp_extract(trim(replace(customer_state, '"', ''), ' '), '[^,]*$'), ' ')) AS state
    FROM stg_customers
    UNION ALL
    SELECT DISTINCT 's', trim(replace(seller_id, '"', ''), ' '), nfc_normalize(upper(trim(replace(seller_city, '"', ''), ' '))),
           upper(trim(regexp_extract(trim(replace(seller_state, '"', ''), ' '), '[^,]*$'), ' '))
    FROM stg_sellers
),
cities AS (
    SELECT state, city, strip_accents(city) AS plain, count(*) AS n FROM places WHERE city <> '' AND state <> '' GROUP BY state, city
)
SELECT a.state, b.city, a.city AS likely_city, CAST(a.plain <> b.plain AS INTEGER) AS errors, b.n AS addresses, a.n AS likely_addresses
FROM cities a JOIN cities b ON a.state = b.state AND (a.n > b.n OR a.n = b.n AND a.city < b.city)
WHERE damerau_levenshtein(a.plain, b.plain) <= 1
