SELECT * EXCLUDE (received_at)
FROM staged_corrections
WHERE transaction_id IS NOT NULL AND product_sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, product_sku ORDER BY changed_at DESC, change_id DESC) = 1
