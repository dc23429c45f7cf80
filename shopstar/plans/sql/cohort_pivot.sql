WITH typed_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS order_purchase_ts,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_approved_at, '/', '-') AS TIMESTAMP) END AS order_approved_ts,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_carrier_date, '/', '-') AS TIMESTAMP) END AS order_delivered_carrier_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS order_delivered_customer_ts,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END AS order_estimated_delivery_ts
  FROM shop_orders
),
typed_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(shipping_limit_date, '/', '-') AS TIMESTAMP) END AS shipping_limit_ts,
    CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END AS freight_value
  FROM order_lines
),
typed_order_payments AS (
  SELECT order_id, payment_sequential, payment_type,
    CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(payment_installments AS DECIMAL(38,0)) AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END AS payment_value
  FROM order_payments
),
order_payment_rollup AS (
  SELECT order_id, SUM(payment_value) AS payment_total, COUNT(*) AS payment_rows
  FROM typed_order_payments GROUP BY order_id
),
typed_order_reviews AS (
  SELECT review_id, order_id,
    CASE WHEN regexp_full_match(review_score, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(review_score AS DECIMAL(38,0)) AS INTEGER) END AS review_score,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_creation_date, '/', '-') AS TIMESTAMP) END AS review_creation_ts,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_answer_timestamp, '/', '-') AS TIMESTAMP) END AS review_answer_ts
  FROM order_reviews
),
order_review_rollup AS (
  SELECT order_id, AVG(review_score) AS review_score_avg, MIN(review_creation_ts) AS first_review_created_ts
  FROM typed_order_reviews GROUP BY order_id
),
fact_order_item AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
    CAST(o.order_purchase_ts AS DATE) AS purchase_date_key, o.order_status,
    i.shipping_limit_ts, o.order_approved_ts, o.order_delivered_carrier_ts,
    o.order_delivered_customer_ts, o.order_estimated_delivery_ts,
    i.price AS item_price, i.freight_value, p.payment_total, r.review_score_avg
  FROM typed_order_items i
  JOIN typed_orders o ON i.order_id = o.order_id
  LEFT JOIN order_payment_rollup p ON i.order_id = p.order_id
  LEFT JOIN order_review_rollup r ON i.order_id = r.order_id
),
fact_active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date_key) AS DATE) AS m
  FROM fact_order_item WHERE customer_id IS NOT NULL AND purchase_date_key IS NOT NULL
),
fact_cohort AS (
  SELECT customer_id, MIN(m) AS cohort FROM fact_active GROUP BY customer_id
),
cohort_activity AS (
  SELECT strftime(c.cohort, '%Y-%m') AS cohort_ym,
    CAST((year(a.m) - year(c.cohort)) * 12 + month(a.m) - month(c.cohort) AS BIGINT) AS month_offset,
    COUNT(DISTINCT a.customer_id) AS active_customers
  FROM fact_active a JOIN fact_cohort c ON a.customer_id = c.customer_id
  WHERE (year(a.m) - year(c.cohort)) * 12 + month(a.m) - month(c.cohort) BETWEEN 0 AND 12
  GROUP BY 1, 2
)
SELECT cohort_ym, CAST(COALESCE(SUM(CASE WHEN month_offset = 0 THEN active_customers END), 0) AS BIGINT) AS "0", CAST(COALESCE(SUM(CASE WHEN month_offset = 1 THEN active_customers END), 0) AS BIGINT) AS "1", CAST(COALESCE(SUM(CASE WHEN month_offset = 2 THEN active_customers END), 0) AS BIGINT) AS "2", CAST(COALESCE(SUM(CASE WHEN month_offset = 3 THEN active_customers END), 0) AS BIGINT) AS "3", CAST(COALESCE(SUM(CASE WHEN month_offset = 4 THEN active_customers END), 0) AS BIGINT) AS "4", CAST(COALESCE(SUM(CASE WHEN month_offset = 5 THEN active_customers END), 0) AS BIGINT) AS "5", CAST(COALESCE(SUM(CASE WHEN month_offset = 6 THEN active_customers END), 0) AS BIGINT) AS "6", CAST(COALESCE(SUM(CASE WHEN month_offset = 7 THEN active_customers END), 0) AS BIGINT) AS "7", CAST(COALESCE(SUM(CASE WHEN month_offset = 8 THEN active_customers END), 0) AS BIGINT) AS "8", CAST(COALESCE(SUM(CASE WHEN month_offset = 9 THEN active_customers END), 0) AS BIGINT) AS "9", CAST(COALESCE(SUM(CASE WHEN month_offset = 10 THEN active_customers END), 0) AS BIGINT) AS "10", CAST(COALESCE(SUM(CASE WHEN month_offset = 11 THEN active_customers END), 0) AS BIGINT) AS "11", CAST(COALESCE(SUM(CASE WHEN month_offset = 12 THEN active_customers END), 0) AS BIGINT) AS "12" FROM cohort_activity GROUP BY cohort_ym ORDER BY cohort_ym
