-- Delivered orders that arrived on a later day than promised.
SELECT order_id, customer_id, delivered_customer_ts, estimated_delivery_ts,
       CAST(date_diff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_customer_ts AS DATE)) AS INTEGER) AS days_late
FROM o_typed
WHERE lower(order_status) = 'delivered' AND CAST(delivered_customer_ts AS DATE) > CAST(estimated_delivery_ts AS DATE)
