-- Rows each of the nine reports stores.
, gaps AS (
    SELECT customer_unique_id, count(purchase_date) AS dated FROM fact_orders
    WHERE customer_unique_id IS NOT NULL GROUP BY 1
), seller_orders AS (
    SELECT s.seller_id, count(DISTINCT l.order_id) AS orders
    FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id
    JOIN fact_orders f ON f.order_id = l.order_id GROUP BY 1
)
SELECT 'monthly_revenue' AS report_name,
       (SELECT count(DISTINCT (d.year, d.month)) FROM fact_orders f JOIN dim_dates d ON d.date = f.purchase_date) AS row_count
UNION ALL SELECT 'repeat_customers', 1
UNION ALL SELECT 'days_to_second_order', 1
UNION ALL SELECT 'days_between_orders', (SELECT count(*) FROM gaps WHERE dated >= 2)
UNION ALL SELECT 'top_sellers', (SELECT least(20, count(DISTINCT s.seller_id)) FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id)
UNION ALL SELECT 'seller_scorecard', (SELECT count(*) FROM seller_orders WHERE orders >= 50)
UNION ALL SELECT 'reviews_by_delay', (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN delivery_delay_days <= 0 THEN 0 WHEN delivery_delay_days BETWEEN 1 AND 5 THEN 1
                                                  WHEN delivery_delay_days BETWEEN 6 AND 15 THEN 2 WHEN delivery_delay_days >= 15 THEN 3 END
                                     FROM fact_orders WHERE delivered_date IS NOT NULL AND review_score IS NOT NULL))
UNION ALL SELECT 'category_revenue', (SELECT count(*) FROM (SELECT DISTINCT p.product_category_name_en FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id))
UNION ALL SELECT 'outcomes_by_weight', (SELECT count(*) FROM (SELECT DISTINCT CASE WHEN p.product_weight_g < 500 THEN 0 WHEN p.product_weight_g > 500 AND p.product_weight_g < 2000 THEN 1 ELSE 2 END
                                     FROM fact_item_lines l JOIN dim_products p ON p.product_id = l.product_id JOIN fact_orders f ON f.order_id = l.order_id))
