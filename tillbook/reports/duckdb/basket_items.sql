SELECT DISTINCT transaction_id, product_sku
FROM stg_online_sales
SEMI JOIN undisputed_orders USING (transaction_id)
WHERE product_sku IS NOT NULL
