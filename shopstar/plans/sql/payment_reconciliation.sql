WITH lines AS (
  SELECT order_id, CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DECIMAL(38,10)) END AS price, CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DECIMAL(38,10)) END AS freight
  FROM (SELECT DISTINCT * FROM order_lines)
),
charges AS (
  SELECT order_id, ROUND(SUM(CASE WHEN price IS NOT NULL OR freight IS NOT NULL THEN COALESCE(price, 0) + COALESCE(freight, 0) END), 2) AS charged,
    BOOL_OR(price IS NULL OR freight IS NULL) AS bad
  FROM lines GROUP BY order_id
),
payments AS (
  SELECT order_id, CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(38,10)) END AS amount FROM (SELECT DISTINCT * FROM order_payments)
),
paid AS (
  SELECT order_id, ROUND(SUM(amount), 2) AS paid, BOOL_OR(amount IS NULL) AS bad FROM payments GROUP BY order_id
),
ids AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_lines UNION SELECT order_id FROM order_payments
)
SELECT i.order_id, CAST(c.charged AS DOUBLE) AS charged, CAST(p.paid AS DOUBLE) AS paid,
  CAST(p.paid - c.charged AS DOUBLE) AS difference,
  CASE WHEN i.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'no_order'
    WHEN c.order_id IS NULL THEN 'no_lines'
    WHEN p.order_id IS NULL THEN 'no_payment'
    WHEN c.bad OR p.bad THEN 'unreadable'
    WHEN p.paid = c.charged THEN 'matched'
    WHEN p.paid > c.charged THEN 'overpaid' ELSE 'underpaid' END AS status
FROM ids i LEFT JOIN charges c ON i.order_id = c.order_id LEFT JOIN paid p ON i.order_id = p.order_id
