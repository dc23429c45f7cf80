WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS lng
  FROM zip_geolocation
),
places AS (
  SELECT zip, RADIANS(AVG(lat)) AS lat, RADIANS(AVG(lng)) AS lng FROM points
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY zip
),
orders AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END AS bought,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END AS delivered
  FROM (SELECT DISTINCT * FROM shop_orders)
),
lines AS (
  SELECT CASE WHEN regexp_full_match(l.freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(l.freight_value AS DOUBLE) END AS freight,
    CASE WHEN o.delivered >= o.bought THEN EPOCH(o.delivered - o.bought) / 86400 END AS days,
    2 * 6371 * ASIN(SQRT(POW(SIN((b.lat - a.lat) / 2), 2) + COS(a.lat) * COS(b.lat) * POW(SIN((b.lng - a.lng) / 2), 2))) AS km
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN orders o ON l.order_id = o.order_id
  JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
  JOIN (SELECT DISTINCT * FROM shop_sellers) s ON l.seller_id = s.seller_id
  JOIN places a ON s.seller_zip_code_prefix = a.zip
  JOIN places b ON c.customer_zip_code_prefix = b.zip
)
SELECT CAST(FLOOR(km / 100) * 100 AS BIGINT) AS band_km, COUNT(*) AS lines, AVG(freight) AS freight_mean,
  AVG(days) AS delivery_days_mean
FROM lines GROUP BY 1
