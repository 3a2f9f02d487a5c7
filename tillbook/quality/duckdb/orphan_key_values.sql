SELECT *, count(*) AS fact_rows
FROM (
  SELECT 'fact_sales_line', 'product_sku', product_sku
  FROM fact_sales_line ANTI JOIN dim_product USING (product_sku)
  WHERE product_sku IS NOT NULL
  UNION ALL
  SELECT 'fact_sales_line', 'transaction_date', transaction_date::TEXT
  FROM fact_sales_line ANTI JOIN dim_date ON transaction_date = "date"
  UNION ALL
  SELECT 'fact_orders', 'customer_id', customer_id
  FROM undisputed_orders ANTI JOIN dim_customer USING (customer_id)
  WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'fact_orders', 'transaction_date', transaction_date::TEXT
  FROM fact_orders ANTI JOIN dim_date ON transaction_date = "date"
  UNION ALL
  SELECT 'fact_marketing_daily', 'spend_date', spend_date::TEXT
  FROM fact_marketing_daily ANTI JOIN dim_date ON spend_date = "date"
) AS orphans(fact_table, column_name, missing_value)
GROUP BY ALL
