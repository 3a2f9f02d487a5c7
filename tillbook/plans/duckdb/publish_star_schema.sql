SELECT
  table_name,
  row_count,
  (len(filled) * row_count - list_sum(filled))::BIGINT AS null_values,
  amount::DECIMAL(18,2) AS amount,
  (SELECT sum(orphan_rows) FROM check_referential_integrity__screened WHERE starts_with(check_name, table_name))
    ::BIGINT AS orphan_rows
FROM (
  SELECT 'dim_date', n, [*COLUMNS(* EXCLUDE n)], NULL FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_date)
  UNION ALL
  SELECT 'dim_customer', n, [*COLUMNS(* EXCLUDE n)], NULL
  FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_customer__screened)
  UNION ALL
  SELECT 'dim_product', n, [*COLUMNS(* EXCLUDE n)], NULL
  FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM dim_product__screened)
  UNION ALL
  SELECT 'fact_sales_line', n, [*COLUMNS(* EXCLUDE (n, money))], money
  FROM (SELECT count(*) AS n, sum(invoice_value) AS money, count(COLUMNS(*)) FROM fact_sales_line__screened)
  UNION ALL
  SELECT 'fact_orders', n, [*COLUMNS(* EXCLUDE (n, money))], money
  FROM (SELECT count(*) AS n, sum(order_revenue) AS money, count(COLUMNS(*)) FROM fact_orders__screened)
  UNION ALL
  SELECT 'fact_marketing_daily', n, [*COLUMNS(* EXCLUDE (n, money))], money
  FROM (SELECT count(*) AS n, sum(spend) AS money, count(COLUMNS(*)) FROM fact_marketing_daily__screened)
) AS census(table_name, row_count, filled, amount)
