SELECT DISTINCT COLUMNS('^product_') FROM stg_online_sales WHERE product_sku IS NOT NULL
