WITH typed_category_translation AS (
  SELECT product_category_name, product_category_name_english FROM category_translation
)
SELECT * FROM typed_category_translation
