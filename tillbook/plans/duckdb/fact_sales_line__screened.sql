SELECT * FROM fact_sales_line
WHERE transaction_id IS NOT NULL AND product_sku IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY transaction_id, product_sku) = 1
