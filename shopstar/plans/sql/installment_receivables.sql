WITH paid AS (
  SELECT o.bought, p.cents, CASE WHEN p.n BETWEEN 1 AND 24 THEN p.n ELSE 1 END AS n
  FROM (
    SELECT order_id, CAST(ROUND(CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DECIMAL(20,6)) END, 2) * 100 AS BIGINT) AS cents,
      TRY_CAST(CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_installments AS DECIMAL(38,0)) END AS INTEGER) AS n
    FROM (SELECT DISTINCT * FROM order_payments)
  ) p
  JOIN (
    SELECT order_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END) AS DATE) AS bought
    FROM (SELECT DISTINCT * FROM shop_orders)
  ) o ON o.order_id = p.order_id
  WHERE o.bought IS NOT NULL AND p.cents IS NOT NULL
),
parts AS (
  SELECT bought, CAST(bought + to_months(CAST(i AS INTEGER)) AS DATE) AS due_month,
    CASE WHEN i = 0 THEN cents - (n - 1) * CAST(trunc(cents / n) AS BIGINT) ELSE CAST(trunc(cents / n) AS BIGINT) END AS cents
  FROM paid, LATERAL (SELECT UNNEST(range(0, n)) AS i)
),
due AS (SELECT due_month, COUNT(*) AS parts, SUM(cents) AS cents FROM parts GROUP BY 1)
SELECT due_month, parts, cents / 100.0 AS amount,
  COALESCE((SELECT SUM(p.cents) FROM parts p WHERE p.due_month > d.due_month AND p.bought <= d.due_month), 0) / 100.0 AS outstanding
FROM due d
