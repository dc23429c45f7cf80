WITH typed_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers
)
SELECT * FROM typed_sellers
