SELECT a.product_id, b.product_id AS also_bought, COUNT(DISTINCT a.order_id) AS orders,
  COUNT(DISTINCT a.order_id) / ANY_VALUE(n.orders) AS share
FROM order_lines a
JOIN order_lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
JOIN (SELECT product_id, COUNT(DISTINCT order_id) AS orders FROM order_lines GROUP BY 1) n ON n.product_id = a.product_id
GROUP BY 1, 2
