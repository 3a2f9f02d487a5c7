SELECT * EXCLUDE variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id, product_sku) AS variants
  FROM (SELECT DISTINCT * FROM stg_online_sales)
)
WHERE variants = 1 AND transaction_id IS NOT NULL AND product_sku IS NOT NULL
  AND transaction_date IS NOT NULL AND quantity > 0 AND least(avg_price, delivery_charges, 0) = 0
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM stg_customer_data__accepted))
