WITH typed_geolocation AS (
  SELECT geolocation_zip_code_prefix,
    CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng,
    geolocation_city, geolocation_state
  FROM zip_geolocation
),
geolocation_zip_centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
    COUNT(*) FILTER (WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180) AS points,
    AVG(geolocation_lat) FILTER (WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180) AS lat_mean,
    AVG(geolocation_lng) FILTER (WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180) AS lng_mean
  FROM typed_geolocation GROUP BY geolocation_zip_code_prefix
)
SELECT c.customer_id, c.customer_zip_code_prefix, g.lat_mean, g.lng_mean
FROM shop_customers c LEFT JOIN geolocation_zip_centroids g ON c.customer_zip_code_prefix = g.zip_code_prefix
