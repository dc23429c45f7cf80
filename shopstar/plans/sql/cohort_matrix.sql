WITH typed_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS order_purchase_ts,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_approved_at, '/', '-') AS TIMESTAMP) END AS order_approved_ts,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_carrier_date, '/', '-') AS TIMESTAMP) END AS order_delivered_carrier_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS order_delivered_customer_ts,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END AS order_estimated_delivery_ts
  FROM shop_orders
),
typed_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM shop_customers
),
unique_customers AS (
  SELECT DISTINCT * FROM typed_customers
),
person_active AS (
  SELECT DISTINCT c.customer_unique_id AS who, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS m
  FROM typed_orders o JOIN unique_customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_ts IS NOT NULL
),
person_cohort AS (SELECT who, MIN(m) AS cohort FROM person_active GROUP BY who),
cells AS (
  SELECT p.cohort, (year(a.m) - year(p.cohort)) * 12 + month(a.m) - month(p.cohort) AS k, COUNT(*) AS n
  FROM person_active a JOIN person_cohort p ON a.who = p.who GROUP BY 1, 2
),
grid AS (
  SELECT cohort, list(COALESCE((SELECT n FROM cells c2 WHERE c2.cohort = g.cohort AND c2.k = j), 0)::BIGINT ORDER BY j) AS row_cells
  FROM (SELECT DISTINCT cohort FROM cells) g, range(13) t(j) GROUP BY cohort
)
SELECT list(strftime(cohort, '%Y-%m-%d') ORDER BY cohort) AS cohort_months,
  [0,1,2,3,4,5,6,7,8,9,10,11,12]::INTEGER[] AS months_since,
  list(row_cells ORDER BY cohort) AS matrix
FROM grid
