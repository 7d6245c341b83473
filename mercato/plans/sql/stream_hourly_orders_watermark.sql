-- Orders per purchase hour; rows landing over 48 hours after the hour closes count as late.
, h AS (SELECT date_trunc('hour', purchase_ts) AS hour_start, loaded_at FROM o_typed WHERE purchase_ts IS NOT NULL)
SELECT hour_start,
       count(*) FILTER (WHERE NOT (loaded_at > hour_start + INTERVAL 49 HOUR)) AS orders,
       count(*) FILTER (WHERE loaded_at > hour_start + INTERVAL 49 HOUR) AS late_rows
FROM h GROUP BY hour_start
