SELECT * FROM dim_product
WHERE product_sku IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY product_sku) = 1
