WITH typed_products AS (
  SELECT product_id, product_category_name,
    CASE WHEN regexp_full_match(product_name_lenght, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_name_lenght AS DECIMAL(38,0)) AS INTEGER) END AS product_name_length,
    CASE WHEN regexp_full_match(product_description_lenght, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_description_lenght AS DECIMAL(38,0)) AS INTEGER) END AS product_description_length,
    CASE WHEN regexp_full_match(product_photos_qty, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_photos_qty AS DECIMAL(38,0)) AS INTEGER) END AS product_photos_qty,
    CASE WHEN regexp_full_match(product_weight_g, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_weight_g AS DECIMAL(38,0)) AS INTEGER) END AS product_weight_g,
    CASE WHEN regexp_full_match(product_length_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_length_cm AS DECIMAL(38,0)) AS INTEGER) END AS product_length_cm,
    CASE WHEN regexp_full_match(product_height_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_height_cm AS DECIMAL(38,0)) AS INTEGER) END AS product_height_cm,
    CASE WHEN regexp_full_match(product_width_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_width_cm AS DECIMAL(38,0)) AS INTEGER) END AS product_width_cm
  FROM shop_products
)
SELECT * FROM typed_products
