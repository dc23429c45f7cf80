WITH typed_order_reviews AS (
  SELECT CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_creation_date, '/', '-') AS TIMESTAMP) END AS review_creation_ts, CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_answer_timestamp, '/', '-') AS TIMESTAMP) END AS review_answer_ts
  FROM order_reviews
)
SELECT CAST(date_trunc('month', review_creation_ts) AS DATE) AS month_start, COUNT(*) AS reviews,
  COUNT(review_answer_ts) AS answered,
  AVG(CASE WHEN review_answer_ts >= review_creation_ts THEN epoch(review_answer_ts - review_creation_ts) / 86400.0 * 24.0 END) AS mean_answer_hours
FROM typed_order_reviews WHERE review_creation_ts IS NOT NULL GROUP BY 1
