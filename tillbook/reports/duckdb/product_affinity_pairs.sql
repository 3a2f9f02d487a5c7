WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_sku) AS sold FROM basket_items)
SELECT
  a.product_sku AS sku_a,
  b.product_sku AS sku_b,
  count(*) AS pair_orders,
  a.sold AS orders_a,
  b.sold AS orders_b,
  count(*) / a.sold AS confidence_a_to_b,
  count(*) / b.sold AS confidence_b_to_a,
  count(*) * (SELECT count(DISTINCT transaction_id) FROM basket_items) / (a.sold * b.sold) AS lift
FROM items AS a
JOIN items AS b ON a.transaction_id = b.transaction_id AND a.product_sku < b.product_sku
GROUP BY sku_a, sku_b, a.sold, b.sold
HAVING count(*) >= 5
