WITH typed_geolocation AS (
  SELECT geolocation_zip_code_prefix,
    CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng,
    geolocation_city, geolocation_state
  FROM zip_geolocation
)
SELECT * FROM typed_geolocation
