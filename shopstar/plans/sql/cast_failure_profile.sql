SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, COUNT(order_purchase_timestamp) AS present, CAST(COALESCE(SUM(CASE WHEN order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_purchase_timestamp, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, COUNT(order_approved_at) AS present, CAST(COALESCE(SUM(CASE WHEN order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_approved_at, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, COUNT(order_delivered_carrier_date) AS present, CAST(COALESCE(SUM(CASE WHEN order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_carrier_date, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, COUNT(order_delivered_customer_date) AS present, CAST(COALESCE(SUM(CASE WHEN order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_delivered_customer_date, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, COUNT(order_estimated_delivery_date) AS present, CAST(COALESCE(SUM(CASE WHEN order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(order_estimated_delivery_date, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_date' AS column_name, COUNT(shipping_limit_date) AS present, CAST(COALESCE(SUM(CASE WHEN shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(shipping_limit_date, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'price' AS column_name, COUNT(price) AS present, CAST(COALESCE(SUM(CASE WHEN price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, COUNT(freight_value) AS present, CAST(COALESCE(SUM(CASE WHEN freight_value IS NOT NULL AND (CASE WHEN regexp_full_match(freight_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(freight_value AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, COUNT(payment_installments) AS present, CAST(COALESCE(SUM(CASE WHEN payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, COUNT(payment_value) AS present, CAST(COALESCE(SUM(CASE WHEN payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(payment_value AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, COUNT(review_score) AS present, CAST(COALESCE(SUM(CASE WHEN review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, COUNT(review_creation_date) AS present, CAST(COALESCE(SUM(CASE WHEN review_creation_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_creation_date, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, COUNT(review_answer_timestamp) AS present, CAST(COALESCE(SUM(CASE WHEN review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?') THEN TRY_CAST(replace(review_answer_timestamp, '/', '-') AS TIMESTAMP) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM order_reviews
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name_lenght' AS column_name, COUNT(product_name_lenght) AS present, CAST(COALESCE(SUM(CASE WHEN product_name_lenght IS NOT NULL AND (CASE WHEN regexp_full_match(product_name_lenght, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_name_lenght AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_description_lenght' AS column_name, COUNT(product_description_lenght) AS present, CAST(COALESCE(SUM(CASE WHEN product_description_lenght IS NOT NULL AND (CASE WHEN regexp_full_match(product_description_lenght, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_description_lenght AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_photos_qty' AS column_name, COUNT(product_photos_qty) AS present, CAST(COALESCE(SUM(CASE WHEN product_photos_qty IS NOT NULL AND (CASE WHEN regexp_full_match(product_photos_qty, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_photos_qty AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_weight_g' AS column_name, COUNT(product_weight_g) AS present, CAST(COALESCE(SUM(CASE WHEN product_weight_g IS NOT NULL AND (CASE WHEN regexp_full_match(product_weight_g, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_weight_g AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_length_cm' AS column_name, COUNT(product_length_cm) AS present, CAST(COALESCE(SUM(CASE WHEN product_length_cm IS NOT NULL AND (CASE WHEN regexp_full_match(product_length_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_length_cm AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_height_cm' AS column_name, COUNT(product_height_cm) AS present, CAST(COALESCE(SUM(CASE WHEN product_height_cm IS NOT NULL AND (CASE WHEN regexp_full_match(product_height_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_height_cm AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_width_cm' AS column_name, COUNT(product_width_cm) AS present, CAST(COALESCE(SUM(CASE WHEN product_width_cm IS NOT NULL AND (CASE WHEN regexp_full_match(product_width_cm, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRY_CAST(product_width_cm AS DECIMAL(38,0)) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM shop_products
UNION ALL
SELECT 'zip_geolocation' AS table_name, 'geolocation_lat' AS column_name, COUNT(geolocation_lat) AS present, CAST(COALESCE(SUM(CASE WHEN geolocation_lat IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lat, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lat AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM zip_geolocation
UNION ALL
SELECT 'zip_geolocation' AS table_name, 'geolocation_lng' AS column_name, COUNT(geolocation_lng) AS present, CAST(COALESCE(SUM(CASE WHEN geolocation_lng IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lng, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(geolocation_lng AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed FROM zip_geolocation
