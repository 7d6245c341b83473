-- Orders without a payment landed by 24 hours after the order landed.
SELECT o.order_id, o.customer_id, o.order_status, o.loaded_at, o.loaded_at + INTERVAL 24 HOURS AS deadline
FROM o_clean o
WHERE NOT EXISTS (
    SELECT 1 FROM stg_payments p
    WHERE trim(replace(p.order_id, '"', ''), ' ') = o.order_id AND o.order_id <> ''
      AND p.loaded_at <= o.loaded_at + INTERVAL 24 HOURS
)
