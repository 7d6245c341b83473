-- Order lines with names and their share of the order's payments, rounded to whole cents.
, j AS (
    SELECT coalesce(l.order_id, f.order_id) AS order_id, l.order_item_id, f.purchase_date, lower(f.order_status) AS order_status,
           f.customer_unique_id, l.product_id, l.seller_id, l.price, l.freight_value,
           CAST(f.total_paid * 100 AS HUGEINT) AS paid,
           CAST((coalesce(l.price, 0) + coalesce(l.freight_value, 0)) * 100 AS HUGEINT) AS w
    FROM fact_item_lines l FULL JOIN fact_orders f ON f.order_id = l.order_id
), s AS (
    SELECT *, sum(w) OVER o AS total, count(*) OVER o AS n,
           row_number() OVER (PARTITION BY order_id ORDER BY order_item_id NULLS FIRST, product_id NULLS FIRST,
                              seller_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST) AS place
    FROM j WINDOW o AS (PARTITION BY order_id)
), c AS (
    SELECT *, CASE WHEN total = 0 THEN paid // n ELSE CAST(paid * w AS HUGEINT) // CAST(total AS HUGEINT) END AS cents FROM s
), r AS (
    SELECT *, cents + CASE WHEN place <= paid - sum(cents) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS share FROM c
)
SELECT r.order_id, r.order_item_id, r.purchase_date, r.order_status, r.customer_unique_id, dc.state AS customer_state,
       r.product_id, dp.category AS product_category, r.seller_id, ds.state AS seller_state, r.price, r.freight_value,
       CAST(CAST(r.share AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS paid_share
FROM r
LEFT JOIN dim_customers dc ON dc.customer_unique_id = r.customer_unique_id
LEFT JOIN (SELECT product_id, max(product_category_name_en) AS category FROM dim_products GROUP BY 1) dp ON dp.product_id = r.product_id
LEFT JOIN (SELECT seller_id, max(state) AS state FROM dim_sellers GROUP BY 1) ds ON ds.seller_id = r.seller_id
