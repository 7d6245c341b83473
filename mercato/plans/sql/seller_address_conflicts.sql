-- Sellers whose cleaned rows still disagree.
SELECT seller_id, count(*) AS versions FROM dim_sellers GROUP BY seller_id HAVING count(*) > 1
