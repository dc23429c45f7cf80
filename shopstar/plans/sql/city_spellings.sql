WITH texts AS (
  SELECT city_raw, COUNT(*) AS rows, NULLIF(LOWER(TRIM(regexp_replace(city_raw, '\s+', ' ', 'g'))), '') AS spelling
  FROM (
    SELECT customer_city AS city_raw FROM shop_customers
    UNION ALL SELECT seller_city FROM shop_sellers
    UNION ALL SELECT geolocation_city FROM zip_geolocation
  ) WHERE city_raw IS NOT NULL GROUP BY 1
),
spellings AS (SELECT spelling, strip_accents(spelling) AS name, SUM(rows) AS n FROM texts WHERE spelling IS NOT NULL GROUP BY 1),
best AS (SELECT spelling, FIRST_VALUE(spelling) OVER (PARTITION BY name ORDER BY n DESC, spelling) AS city FROM spellings)
SELECT t.city_raw, b.city, t.rows FROM texts t LEFT JOIN best b ON b.spelling = t.spelling
