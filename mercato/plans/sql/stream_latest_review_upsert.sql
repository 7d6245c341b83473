-- Each order's current review: newest creation time, higher score, a comment, smaller id.
, r AS (
    SELECT trim(replace(order_id, '"', ''), ' ') AS order_id, trim(replace(review_id, '"', ''), ' ') AS review_id,
           trim(replace(review_score, '"', ''), ' ') AS t_score, trim(replace(review_creation_date, '"', ''), ' ') AS t_created,
           nullif(trim(replace(review_comment_message, '"', ''), ' '), '') IS NOT NULL AS has_review_comment
    FROM stg_reviews
), t AS (
    SELECT order_id, review_id, has_review_comment,
           CASE WHEN regexp_full_match(t_score, '[+-]?[0-9]+') THEN try_cast(t_score AS INTEGER) END AS review_score,
           CASE WHEN regexp_full_match(t_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
                THEN try_cast(replace(t_created, 'T', ' ') AS TIMESTAMP) END AS review_creation_ts
    FROM r WHERE order_id IS NOT NULL
)
SELECT order_id, review_id, review_score, has_review_comment, review_creation_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_ts DESC NULLS LAST,
           review_score DESC NULLS LAST, has_review_comment DESC, review_id) AS rn
    FROM t
) WHERE rn = 1
