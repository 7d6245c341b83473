-- Each distinct staged review row once.
SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, loaded_at
FROM stg_reviews
