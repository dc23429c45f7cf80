WITH orders AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS bought
  FROM (SELECT DISTINCT * FROM shop_orders)
),
visits AS (
  SELECT c.customer_unique_id, o.order_id, o.bought, c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state,
    ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.bought, o.order_id) AS nth
  FROM orders o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
  WHERE o.bought IS NOT NULL
),
starts AS (
  SELECT v.*, ROW_NUMBER() OVER (PARTITION BY v.customer_unique_id ORDER BY v.nth) AS version
  FROM visits v LEFT JOIN visits p ON p.customer_unique_id = v.customer_unique_id AND p.nth = v.nth - 1
  WHERE p.nth IS NULL OR p.zip IS DISTINCT FROM v.zip
),
spans AS (
  SELECT s.*, n.nth AS next_nth, n.bought AS next_bought
  FROM starts s LEFT JOIN starts n ON n.customer_unique_id = s.customer_unique_id AND n.version = s.version + 1
)
SELECT s.customer_unique_id, s.version, s.zip AS zip_code_prefix, s.city, s.state, s.bought AS valid_from,
  s.next_bought AS valid_to, COUNT(*) AS orders
FROM spans s JOIN visits v ON v.customer_unique_id = s.customer_unique_id AND v.nth >= s.nth AND v.nth < COALESCE(s.next_nth, 1e12)
GROUP BY ALL
