SELECT *, if(orphan_rows = 0, 'PASS', 'FAIL') AS check_status
FROM (
  VALUES
    (
      'fact_sales_line: product_sku missing in dim_product',
      (SELECT count(product_sku) FROM fact_sales_line ANTI JOIN dim_product USING (product_sku))
    ),
    (
      'fact_sales_line: transaction_date missing in dim_date',
      (SELECT count(*) FROM fact_sales_line ANTI JOIN dim_date ON transaction_date = "date")
    ),
    (
      'fact_orders: customer_id missing in dim_customer (non-conflicted)',
      (SELECT count(customer_id) FROM undisputed_orders ANTI JOIN dim_customer USING (customer_id))
    ),
    (
      'fact_orders: transaction_date missing in dim_date',
      (SELECT count(*) FROM fact_orders ANTI JOIN dim_date ON transaction_date = "date")
    ),
    (
      'fact_marketing_daily: spend_date missing in dim_date',
      (SELECT count(*) FROM fact_marketing_daily ANTI JOIN dim_date ON spend_date = "date")
    )
) AS counts(check_name, orphan_rows)
