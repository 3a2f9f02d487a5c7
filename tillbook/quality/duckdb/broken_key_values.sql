SELECT *, if(list_count(key_values) < len(key_values), 'null_key', 'repeated_key') AS fault, count(*) AS row_count
FROM (
  SELECT 'dim_customer', [customer_id] FROM dim_customer
  UNION ALL
  SELECT 'dim_product', [product_sku] FROM dim_product
  UNION ALL
  SELECT 'fact_sales_line', [transaction_id, product_sku] FROM fact_sales_line
  UNION ALL
  SELECT 'fact_orders', [transaction_id] FROM fact_orders
  UNION ALL
  SELECT 'fact_marketing_daily', [spend_date::TEXT, channel] FROM fact_marketing_daily
) AS keyed(table_name, key_values)
GROUP BY ALL
HAVING row_count > 1 OR fault = 'null_key'
