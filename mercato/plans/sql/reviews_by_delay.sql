-- Orders and integer mean review score per delivery delay band.
SELECT CASE WHEN delivery_delay_days <= 0 THEN 'ON TIME/ EARLY'
            WHEN delivery_delay_days BETWEEN 1 AND 5 THEN '1-5 Days late'
            WHEN delivery_delay_days BETWEEN 6 AND 15 THEN '6-15 Days late'
            WHEN delivery_delay_days >= 15 THEN '15 + days late' END AS delay_bucket,
       count(*) AS total_orders,
       CAST(sum(review_score) // count(review_score) AS INTEGER) AS avg_review_score
FROM fact_orders WHERE delivered_date IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1 ORDER BY total_orders DESC
