-- Reviews, answered reviews and mean whole answer hours per parsed score, repeats once.
, d AS (SELECT DISTINCT * FROM stg_reviews),
c AS (
    SELECT trim(replace(review_score, '"', ''), ' ') AS t_score,
           trim(replace(review_creation_date, '"', ''), ' ') AS t_created,
           trim(replace(review_answer_timestamp, '"', ''), ' ') AS t_answer
    FROM d
), t AS (
    SELECT CASE WHEN regexp_full_match(t_score, '[+-]?[0-9]+') THEN try_cast(t_score AS INTEGER) END AS review_score,
           CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_cast(replace(t_created, 'T', ' ') AS TIMESTAMP) END AS created,
           CASE WHEN regexp_full_match(t_answer, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?') THEN try_cast(replace(t_answer, 'T', ' ') AS TIMESTAMP) END AS answered
    FROM c
), h AS (SELECT review_score, CAST(trunc((epoch(answered) - epoch(created)) / 3600) AS BIGINT) AS answer_hours FROM t)
SELECT review_score, count(*) AS reviews, count(answer_hours) AS answered,
       CAST(CASE WHEN count(answer_hours) > 0 THEN sum(answer_hours) // count(answer_hours) END AS INTEGER) AS avg_answer_hours
FROM h GROUP BY review_score
