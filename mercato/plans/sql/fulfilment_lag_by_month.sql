-- Mean hours to approval, days to carrier and days in transit per purchase month.
, r AS (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
           CAST(trunc((epoch(approved_ts) - epoch(purchase_ts)) / 3600) AS BIGINT) AS approval_hours,
           date_diff('day', CAST(approved_ts AS DATE), CAST(delivered_carrier_ts AS DATE)) AS carrier_days,
           date_diff('day', CAST(delivered_carrier_ts AS DATE), CAST(delivered_customer_ts AS DATE)) AS transit_days
    FROM fact_orders WHERE purchase_date IS NOT NULL
)
SELECT year, month, count(*) AS orders,
       CAST(CASE WHEN count(approval_hours) > 0 THEN sum(approval_hours) // count(approval_hours) END AS INTEGER) AS avg_approval_hours,
       CAST(CASE WHEN count(carrier_days) > 0 THEN sum(carrier_days) // count(carrier_days) END AS INTEGER) AS avg_carrier_days,
       CAST(CASE WHEN count(transit_days) > 0 THEN sum(transit_days) // count(transit_days) END AS INTEGER) AS avg_transit_days
FROM r GROUP BY 1, 2
