-- Freight as a percentage of item price per English category.
, agg AS (
    SELECT p.product_category_name_en AS product_category, count(*) AS lines, sum(l.price) AS price_total,
           sum(l.freight_value) AS freight_total
    FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id
    WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL GROUP BY 1
), t AS (SELECT *, CAST(freight_total * 100 AS HUGEINT) AS pc, CAST(price_total * 100 AS HUGEINT) AS wc FROM agg)
SELECT product_category, lines, CAST(price_total AS DECIMAL(38,2)) AS price_total, CAST(freight_total AS DECIMAL(38,2)) AS freight_total,
       CASE WHEN wc <> 0 THEN try_cast(sign(pc) * sign(wc) * ((20000 * abs(pc) + abs(wc)) // (2 * abs(wc))) * 0.01 AS DECIMAL(5,2)) END AS freight_pct
FROM t ORDER BY freight_pct DESC NULLS LAST
