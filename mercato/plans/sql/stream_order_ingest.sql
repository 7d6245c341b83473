-- Every staged order row, cleaned and typed.
SELECT order_id, customer_id, order_status, purchase_ts, approved_ts, delivered_carrier_ts,
       delivered_customer_ts, estimated_delivery_ts, loaded_at
FROM o_typed
