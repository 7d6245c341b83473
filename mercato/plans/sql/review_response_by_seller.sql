-- Per seller: reviews of its orders, answered, mean answer hours, low scores answered within 48 hours.
, d AS (SELECT DISTINCT * FROM stg_reviews),
c AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id,
           trim(replace(review_score, '"', ''), ' ') AS t_score,
           trim(replace(review_creation_date, '"', ''), ' ') AS t_created,
           trim(replace(review_answer_timestamp, '"', ''), ' ') AS t_answer
    FROM d
), t AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(t_score, '[+-]?[0-9]+') THEN try_cast(t_score AS INTEGER) END AS score,
           CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_cast(replace(t_created, 'T', ' ') AS TIMESTAMP) END AS created,
           CASE WHEN regexp_full_match(t_answer, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_cast(replace(t_answer, 'T', ' ') AS TIMESTAMP) END AS answered
    FROM c WHERE order_id IS NOT NULL
), h AS (SELECT order_id, score, CAST(trunc((epoch(answered) - epoch(created)) / 3600) AS BIGINT) AS hours FROM t),
pairs AS (SELECT DISTINCT s.seller_id, l.order_id FROM fact_item_lines l JOIN dim_sellers s ON s.seller_id = l.seller_id),
agg AS (
    SELECT p.seller_id, count(*) AS reviews, count(h.hours) AS answered_reviews, sum(h.hours) AS hours_sum,
           count(*) FILTER (WHERE h.score IN (1, 2)) AS low_score_reviews,
           count(*) FILTER (WHERE h.score IN (1, 2) AND h.hours <= 48) AS low_answered_fast
    FROM pairs p JOIN h ON h.order_id = p.order_id GROUP BY p.seller_id
)
SELECT seller_id, reviews, answered_reviews,
       CAST(CASE WHEN answered_reviews > 0 THEN hours_sum // answered_reviews END AS INTEGER) AS avg_answer_hours,
       low_score_reviews, low_answered_fast,
       CASE WHEN low_score_reviews > 0 THEN try_cast((20000 * low_answered_fast + low_score_reviews) // (2 * low_score_reviews) * 0.01 AS DECIMAL(5,2)) END AS low_answered_fast_pct
FROM agg
