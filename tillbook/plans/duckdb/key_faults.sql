SELECT
  table_name,
  ifnull(sum(copies), 0)::BIGINT AS row_count,
  ifnull(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
  count(*) FILTER (copies > 1 AND NOT has_null) AS duplicate_keys,
  count(*) FILTER (copies = 1 AND NOT has_null) AS sound_rows
FROM unnest(['dim_customer', 'dim_product', 'fact_sales_line', 'fact_orders', 'fact_marketing_daily'])
  AS keyed(table_name)
LEFT JOIN (
  SELECT 'dim_customer', customer_id IS NULL, count(*)
  FROM dim_customer GROUP BY customer_id
  UNION ALL
  SELECT 'dim_product', product_sku IS NULL, count(*)
  FROM dim_product GROUP BY product_sku
  UNION ALL
  SELECT 'fact_sales_line', transaction_id IS NULL OR product_sku IS NULL, count(*)
  FROM fact_sales_line GROUP BY transaction_id, product_sku
  UNION ALL
  SELECT 'fact_orders', transaction_id IS NULL, count(*)
  FROM fact_orders GROUP BY transaction_id
  UNION ALL
  SELECT 'fact_marketing_daily', spend_date IS NULL OR channel IS NULL, count(*)
  FROM fact_marketing_daily GROUP BY spend_date, channel
) AS key_values(table_name, has_null, copies) USING (table_name)
GROUP BY ALL
