WITH lines AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    GREATEST(COALESCE(CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END, 0), 0)
      + GREATEST(COALESCE(CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END, 0), 0) AS weight
  FROM (SELECT DISTINCT * FROM order_lines)
),
orders AS (SELECT order_id, SUM(weight) AS weights, COUNT(*) AS items FROM lines GROUP BY order_id),
paid AS (
  SELECT order_id, SUM(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END) AS paid
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
  CASE WHEN o.weights > 0 THEN p.paid * l.weight / o.weights ELSE p.paid / o.items END AS paid_share
FROM lines l JOIN orders o ON l.order_id = o.order_id LEFT JOIN paid p ON l.order_id = p.order_id
