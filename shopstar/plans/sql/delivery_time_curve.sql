WITH orders AS (
  SELECT customer_id, LOWER(order_status) AS status, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS bought,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS arrived
  FROM (SELECT DISTINCT * FROM shop_orders)
),
counted AS (
  SELECT c.customer_state, COALESCE(CAST(o.arrived AS DATE) <= DATE '2021-12-31', FALSE) AS delivered,
    date_diff('day', CAST(o.bought AS DATE), LEAST(COALESCE(CAST(o.arrived AS DATE), DATE '2021-12-31'), DATE '2021-12-31')) AS days
  FROM orders o JOIN (SELECT DISTINCT * FROM shop_customers) c ON c.customer_id = o.customer_id
  WHERE CAST(o.bought AS DATE) <= DATE '2021-12-31' AND o.status NOT IN ('canceled', 'unavailable')
    AND NOT (o.status = 'delivered' AND o.arrived IS NULL) AND (o.arrived IS NULL OR o.arrived >= o.bought)
),
steps AS (
  SELECT customer_state, days, COUNT(*) FILTER (WHERE delivered) AS delivered,
    (SELECT COUNT(*) FROM counted r WHERE r.customer_state = c.customer_state AND r.days >= c.days) AS at_risk
  FROM counted c GROUP BY 1, 2
)
SELECT customer_state, days, delivered, at_risk,
  1 - (SELECT PRODUCT(1 - e.delivered / e.at_risk) FROM steps e WHERE e.customer_state = s.customer_state AND e.days <= s.days) AS share_delivered
FROM steps s WHERE delivered > 0
