WITH orders AS (
  SELECT CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS DATE) AS bought,
    CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS DATE) AS delivered,
    LOWER(order_status) IN ('canceled', 'unavailable') AS never_open
  FROM (SELECT DISTINCT * FROM shop_orders)
),
days AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(MIN(bought), MAX(bought), INTERVAL 1 DAY)) AS DATE) AS date_key FROM orders
),
placed AS (SELECT bought AS day, COUNT(*) AS n FROM orders WHERE bought IS NOT NULL GROUP BY 1),
delivered AS (SELECT delivered AS day, COUNT(*) AS n FROM orders WHERE bought IS NOT NULL AND delivered IS NOT NULL GROUP BY 1),
still_open AS (
  SELECT d.date_key, COUNT(*) AS n FROM days d
  JOIN orders o ON o.bought <= d.date_key AND (o.delivered IS NULL OR o.delivered > d.date_key) AND NOT o.never_open
  GROUP BY 1
)
SELECT d.date_key, COALESCE(p.n, 0) AS placed, COALESCE(a.n, 0) AS delivered, COALESCE(s.n, 0) AS open_orders
FROM days d LEFT JOIN placed p ON p.day = d.date_key LEFT JOIN delivered a ON a.day = d.date_key
LEFT JOIN still_open s ON s.date_key = d.date_key
