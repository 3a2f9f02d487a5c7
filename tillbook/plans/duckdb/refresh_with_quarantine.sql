SELECT table_name, row_count, staged_rows - row_count AS quarantined_rows, amount::DECIMAL(18,2) AS amount
FROM (
  SELECT 'stg_online_sales', count(*), (SELECT count(*) FROM stg_online_sales), NULL FROM stg_online_sales__accepted
  UNION ALL
  SELECT 'stg_customer_data', count(*), (SELECT count(*) FROM stg_customer_data), NULL FROM stg_customer_data__accepted
  UNION ALL
  SELECT 'stg_discount_coupon', count(*), (SELECT count(*) FROM stg_discount_coupon), NULL
  FROM stg_discount_coupon__accepted
  UNION ALL
  SELECT 'stg_tax_amount', count(*), (SELECT count(*) FROM stg_tax_amount), NULL FROM stg_tax_amount__accepted
  UNION ALL
  SELECT 'stg_marketing_spend', count(*), (SELECT count(*) FROM stg_marketing_spend), NULL
  FROM stg_marketing_spend__accepted
  UNION ALL
  SELECT 'dim_product', count(*), NULL, NULL FROM resolve_product_attributes__accepted
  UNION ALL
  SELECT table_name, row_count, NULL, amount FROM build_mart_layer__accepted WHERE table_name != 'dim_product'
) AS census(table_name, row_count, staged_rows, amount)
