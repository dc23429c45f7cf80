WITH orders AS (
  SELECT order_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END) AS DATE) AS month_start
  FROM (SELECT DISTINCT * FROM shop_orders)
),
raw AS (
  SELECT order_id, 'price' AS measure, CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS value FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT order_id, 'freight_value', CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT order_id, 'payment_value', CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END FROM (SELECT DISTINCT * FROM order_payments)
  UNION ALL SELECT order_id, 'review_score', TRY_CAST(CASE WHEN regexp_full_match(review_score, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(review_score AS DECIMAL(38,0)) END AS INTEGER) FROM (SELECT DISTINCT * FROM order_reviews)
),
found AS (
  SELECT measure, month_start, value FROM raw JOIN orders USING (order_id) WHERE value IS NOT NULL AND month_start IS NOT NULL
),
months AS (SELECT measure, month_start, COUNT(*) AS filled FROM found GROUP BY 1, 2),
pairs AS (
  SELECT m.measure, m.month_start, m.filled, b.filled AS before
  FROM months m JOIN months b ON b.measure = m.measure AND b.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
),
steps AS (
  SELECT p.measure, p.month_start, f.value,
    SUM(CASE WHEN f.month_start = p.month_start THEN 1.0 / p.filled ELSE -1.0 / p.before END) AS step
  FROM pairs p JOIN found f ON f.measure = p.measure AND f.month_start IN (p.month_start, CAST(p.month_start - INTERVAL 1 MONTH AS DATE))
  GROUP BY 1, 2, 3
),
apart AS (
  SELECT measure, month_start, MAX(ABS(total)) AS distance
  FROM (SELECT measure, month_start, SUM(step) OVER (PARTITION BY measure, month_start ORDER BY value) AS total FROM steps)
  GROUP BY 1, 2
)
SELECT m.measure, m.month_start, m.filled, a.distance
FROM months m LEFT JOIN apart a ON a.measure = m.measure AND a.month_start = m.month_start
