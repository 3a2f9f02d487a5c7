SELECT
  *,
  CASE
    WHEN transaction_id IS NULL OR product_sku IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY transaction_id, product_sku) > 1 THEN 'repeated_key'
    WHEN transaction_date IS NULL THEN 'bad_date'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN avg_price < 0 THEN 'negative_price'
  END AS reason
FROM stg_online_sales
QUALIFY reason IS NOT NULL
