WITH typed_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS order_purchase_ts,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_approved_at, '/', '-') AS TIMESTAMP) END AS order_approved_ts,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_carrier_date, '/', '-') AS TIMESTAMP) END AS order_delivered_carrier_ts,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS order_delivered_customer_ts,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END AS order_estimated_delivery_ts
  FROM shop_orders
),
distinct_orders AS (
  SELECT DISTINCT * FROM typed_orders
),
typed_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM shop_customers
),
unique_customers AS (
  SELECT DISTINCT * FROM typed_customers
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
state_totals AS (
  SELECT customer_state,
    CAST(round(rev, 2) AS DOUBLE) AS revenue,
    orders,
    customers,
    CAST(sign(rev) * ((abs(CAST(rev * 10000000000 AS HUGEINT)) * 200 + orders * 10000000000)
      // (2 * orders * 10000000000)) / 100.0 AS DOUBLE) AS aov,
    CASE WHEN timed > 0 THEN CAST((2 * us + timed * 864000000) // (2 * timed * 864000000) / 100.0 AS DOUBLE) END AS delivery_days
  FROM (
    SELECT o.customer_state,
      SUM(CAST(p.payment_total AS DECIMAL(38,10))) AS rev,
      COUNT(*) AS orders,
      COUNT(DISTINCT o.customer_unique_id) AS customers,
      SUM(CASE WHEN o.order_delivered_customer_ts >= o.order_purchase_ts
          THEN CAST(epoch_us(o.order_delivered_customer_ts - o.order_purchase_ts) AS HUGEINT) END) AS us,
      COUNT(CASE WHEN o.order_delivered_customer_ts >= o.order_purchase_ts THEN 1 END) AS timed
    FROM (SELECT d.*, c.customer_state, c.customer_unique_id FROM distinct_orders d
          JOIN unique_customers c ON d.customer_id = c.customer_id) o
    LEFT JOIN order_payment_rollup p ON o.order_id = p.order_id
    GROUP BY o.customer_state
  )
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_state) - 1 AS BIGINT) AS position, *
FROM state_totals
