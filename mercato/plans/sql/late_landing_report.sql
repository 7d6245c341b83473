-- Rows, late rows and rows without an event time per landed table and landing day.
, purchase AS (SELECT order_id, max(purchase_ts) AS event_ts FROM o_typed GROUP BY order_id),
ev AS (
    SELECT 'stg_orders' AS table_name, loaded_at, purchase_ts AS event_ts FROM o_typed
    UNION ALL SELECT 'stg_order_items', i.loaded_at, p.event_ts FROM stg_order_items i
        LEFT JOIN purchase p ON p.order_id = trim(replace(i.order_id, '"', ''), ' ')
    UNION ALL SELECT 'stg_payments', y.loaded_at, p.event_ts FROM stg_payments y
        LEFT JOIN purchase p ON p.order_id = trim(replace(y.order_id, '"', ''), ' ')
    UNION ALL SELECT 'stg_reviews', loaded_at,
        CASE WHEN regexp_full_match(trim(replace(review_answer_timestamp, '"', ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
             THEN try_cast(replace(trim(replace(review_answer_timestamp, '"', ''), ' '), 'T', ' ') AS TIMESTAMP) END
        FROM stg_reviews
)
SELECT table_name, CAST(loaded_at AS DATE) AS landing_date, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > event_ts + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS unknown_event_rows
FROM ev GROUP BY 1, 2
