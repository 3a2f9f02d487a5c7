SELECT
  product_sku,
  any_value(product_description ORDER BY transaction_date DESC NULLS LAST, product_description) AS product_description,
  any_value(product_category ORDER BY transaction_date DESC NULLS LAST, product_category) AS product_category,
  (SELECT count(*) FROM dim_product WHERE product_sku = line.product_sku) AS variants,
  max(transaction_date) AS last_sold
FROM stg_online_sales AS line
WHERE product_sku IS NOT NULL
GROUP BY product_sku
