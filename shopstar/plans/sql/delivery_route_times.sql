WITH typed_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS order_purchase_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS order_delivered_customer_ts,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END AS order_estimated_delivery_ts
  FROM shop_orders
),
distinct_orders AS (SELECT DISTINCT * FROM typed_orders),
unique_customers AS (SELECT DISTINCT * FROM shop_customers),
timed AS (
  SELECT order_id, customer_id, epoch(order_delivered_customer_ts - order_purchase_ts) / 86400.0 AS days,
    CASE WHEN order_estimated_delivery_ts IS NOT NULL THEN
      CASE WHEN order_delivered_customer_ts > order_estimated_delivery_ts THEN 1.0 ELSE 0.0 END END AS late
  FROM distinct_orders
  WHERE order_delivered_customer_ts >= order_purchase_ts
),
routes AS (
  SELECT DISTINCT l.order_id, s.seller_state
  FROM order_lines l JOIN shop_sellers s ON l.seller_id = s.seller_id
)
SELECT r.seller_state, c.customer_state, COUNT(*) AS orders, AVG(t.days) AS avg_delivery_days, AVG(t.late) AS late_share
FROM timed t JOIN unique_customers c ON t.customer_id = c.customer_id
JOIN routes r ON r.order_id = t.order_id
GROUP BY 1, 2
