SELECT 'category_translation' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM category_translation GROUP BY product_category_name, product_category_name_english)
UNION ALL
SELECT 'order_lines' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM order_lines GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
UNION ALL
SELECT 'order_payments' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM shop_customers GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM shop_orders GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)
UNION ALL
SELECT 'shop_products' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM shop_products GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
UNION ALL
SELECT 'shop_sellers' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM shop_sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state)
UNION ALL
SELECT 'zip_geolocation' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeated FROM (SELECT COUNT(*) AS n FROM zip_geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
