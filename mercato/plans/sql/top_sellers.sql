-- The twenty sellers with the highest price plus freight.
, keyed AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id, city NULLS FIRST, state NULLS FIRST, zipcode NULLS FIRST) AS seller_sk FROM dim_sellers)
SELECT k.seller_sk, k.seller_id, CAST(sum(l.price + l.freight_value) AS DECIMAL(38,2)) AS seller_revenue,
       count(DISTINCT l.order_id) AS orders_fulfilled
FROM fact_item_lines l JOIN keyed k ON k.seller_id = l.seller_id
GROUP BY k.seller_sk, k.seller_id
ORDER BY seller_revenue DESC NULLS LAST, k.seller_id, k.seller_sk LIMIT 20
