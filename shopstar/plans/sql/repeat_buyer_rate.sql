WITH typed_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS order_purchase_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS order_delivered_customer_ts,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END AS order_estimated_delivery_ts
  FROM shop_orders
),
distinct_orders AS (SELECT DISTINCT * FROM typed_orders),
unique_customers AS (SELECT DISTINCT * FROM shop_customers),
person_orders AS (
  SELECT DISTINCT c.customer_unique_id AS who, o.order_id, o.order_purchase_ts AS ts
  FROM typed_orders o JOIN unique_customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_ts IS NOT NULL
),
firsts AS (SELECT who, MIN(ts) AS first_ts FROM person_orders GROUP BY who),
per_person AS (
  SELECT f.who, f.first_ts,
    MAX(CASE WHEN p.ts > f.first_ts AND p.ts <= f.first_ts + INTERVAL 90 DAY THEN 1 ELSE 0 END) AS again
  FROM firsts f JOIN person_orders p ON p.who = f.who GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, COUNT(*) AS people,
  CAST(SUM(again) AS BIGINT) AS repeat_buyers, SUM(again) / COUNT(*) AS repeat_share
FROM per_person GROUP BY 1
