WITH typed_order_payments AS (
  SELECT order_id, payment_sequential, payment_type,
    CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(payment_installments AS DECIMAL(38,0)) AS INTEGER) END AS payment_installments,
    CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END AS payment_value
  FROM order_payments
),
order_payment_rollup AS (
  SELECT order_id, SUM(payment_value) AS payment_total, COUNT(*) AS payment_rows
  FROM typed_order_payments GROUP BY order_id
)
SELECT * FROM order_payment_rollup
