SELECT census.*, sound_rows = census.row_count AS key_holds
FROM (
  SELECT 'dim_date', count(*), NULL FROM dim_date
  UNION ALL
  SELECT 'dim_customer', count(*), NULL FROM dim_customer
  UNION ALL
  SELECT 'dim_product', count(*), NULL FROM dim_product
  UNION ALL
  SELECT 'fact_sales_line', count(*), sum(invoice_value)::DECIMAL(18,2) FROM fact_sales_line
  UNION ALL
  SELECT 'fact_orders', count(*), sum(order_revenue)::DECIMAL(18,2) FROM fact_orders
  UNION ALL
  SELECT 'fact_marketing_daily', count(*), sum(spend)::DECIMAL(18,2) FROM fact_marketing_daily
) AS census(table_name, row_count, amount)
LEFT JOIN key_faults USING (table_name)
