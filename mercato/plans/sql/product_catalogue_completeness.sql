-- Products per English category with gaps in weight, size and photos.
, p AS (
    SELECT product_category_name_en AS product_category,
           product_weight_g IS NULL AS w, (product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL) AS sz,
           product_photos_qty IS NULL AS ph
    FROM dim_products
), agg AS (
    SELECT product_category, count(*) AS products, count(*) FILTER (WHERE w) AS missing_weight,
           count(*) FILTER (WHERE sz) AS missing_size, count(*) FILTER (WHERE ph) AS missing_photos,
           count(*) FILTER (WHERE NOT (w OR sz OR ph)) AS complete
    FROM p GROUP BY product_category
)
SELECT product_category, products, missing_weight, missing_size, missing_photos,
       try_cast((20000 * complete + products) // (2 * products) * 0.01 AS DECIMAL(5,2)) AS complete_pct
FROM agg
