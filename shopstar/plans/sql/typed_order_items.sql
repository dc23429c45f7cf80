WITH typed_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(shipping_limit_date, '/', '-') AS TIMESTAMP) END AS shipping_limit_ts,
    CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END AS freight_value
  FROM order_lines
)
SELECT * FROM typed_order_items
