-- Monthly item revenue per English category and its share of the month.
, m AS (
    SELECT p.product_category_name_en AS product_category, CAST(year(f.purchase_date) AS INTEGER) AS year,
           CAST(month(f.purchase_date) AS INTEGER) AS month, sum(l.price) AS revenue, count(DISTINCT l.order_id) AS orders
    FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
    JOIN fact_orders f ON f.order_id = l.order_id
    WHERE f.purchase_date IS NOT NULL
    GROUP BY 1, 2, 3
), t AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) AS pc, CAST(sum(revenue) OVER (PARTITION BY year, month) * 100 AS HUGEINT) AS wc FROM m
)
SELECT product_category, year, month, CAST(revenue AS DECIMAL(38,2)) AS revenue, orders,
       CASE WHEN wc <> 0 THEN try_cast(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(5,2)) END AS month_share_pct
FROM t
