-- Staged lines the line fact drops, as staged, with the reason.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       CASE WHEN trim(replace(order_id, '"', ''), ' ') IS NULL THEN 'missing_order_id' ELSE 'bad_line_number' END AS reason
FROM stg_order_items
WHERE order_id IS NULL
   OR NOT coalesce(regexp_full_match(trim(replace(order_item_id, '"', ''), ' '), '[+-]?[0-9]+'), false)
   OR try_cast(trim(replace(order_item_id, '"', ''), ' ') AS INTEGER) IS NULL
