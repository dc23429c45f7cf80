
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
  CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'orphan_order'
       WHEN (CASE WHEN regexp_full_match(l.price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(l.price AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(l.price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(l.price AS DOUBLE) END) < 0 THEN 'bad_price'
       WHEN l.product_id IS NULL OR l.seller_id IS NULL THEN 'missing_key' END AS reason
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
   OR (CASE WHEN regexp_full_match(l.price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(l.price AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(l.price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(l.price AS DOUBLE) END) < 0
   OR l.product_id IS NULL OR l.seller_id IS NULL
