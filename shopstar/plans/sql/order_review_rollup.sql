WITH typed_order_reviews AS (
  SELECT review_id, order_id,
    CASE WHEN regexp_full_match(review_score, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(review_score AS DECIMAL(38,0)) AS INTEGER) END AS review_score,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_creation_date, '/', '-') AS TIMESTAMP) END AS review_creation_ts,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_answer_timestamp, '/', '-') AS TIMESTAMP) END AS review_answer_ts
  FROM order_reviews
),
order_review_rollup AS (
  SELECT order_id, AVG(review_score) AS review_score_avg, MIN(review_creation_ts) AS first_review_created_ts
  FROM typed_order_reviews GROUP BY order_id
)
SELECT * FROM order_review_rollup
