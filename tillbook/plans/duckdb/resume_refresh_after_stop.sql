SELECT *
FROM (
  SELECT 'stg_online_sales', count(*), 1 FROM stg_online_sales
  UNION ALL
  SELECT 'stg_customer_data', count(*), 1 FROM stg_customer_data
  UNION ALL
  SELECT 'stg_discount_coupon', count(*), 1 FROM stg_discount_coupon
  UNION ALL
  SELECT 'stg_tax_amount', count(*), 1 FROM stg_tax_amount
  UNION ALL
  SELECT 'stg_marketing_spend', count(*), 1 FROM stg_marketing_spend
  UNION ALL
  SELECT 'dim_date', count(*), 1 FROM dim_date
  UNION ALL
  SELECT 'dim_customer', count(*), 1 FROM dim_customer
  UNION ALL
  SELECT 'dim_product', count(*), 1 FROM dim_product
  UNION ALL
  SELECT 'fact_sales_line', count(*), 1 FROM fact_sales_line
  UNION ALL
  SELECT 'fact_orders', count(*), 2 FROM fact_orders
  UNION ALL
  SELECT 'fact_marketing_daily', count(*), 2 FROM fact_marketing_daily
) AS census(table_name, row_count, built_in_run)
