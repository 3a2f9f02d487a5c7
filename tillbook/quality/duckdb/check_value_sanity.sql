SELECT *, if(bad_rows = 0, 'PASS', 'FAIL') AS check_status
FROM (
  VALUES
    (
      'fact_sales_line: invoice_value < 0',
      (SELECT count(*) FILTER (invoice_value < 0) FROM fact_sales_line)
    ),
    (
      'fact_sales_line: quantity <= 0',
      (SELECT count(*) FILTER ((quantity > 0) IS NOT TRUE) FROM fact_sales_line)
    ),
    (
      'fact_sales_line: avg_price < 0',
      (SELECT count(*) FILTER (avg_price < 0) FROM fact_sales_line)
    ),
    (
      'fact_sales_line: discount_rate_applied outside [0, 1]',
      (SELECT count(*) FILTER (discount_rate_applied NOT BETWEEN 0 AND 1) FROM fact_sales_line)
    ),
    (
      'fact_orders: order_revenue < 0',
      (SELECT count(*) FILTER (order_revenue < 0) FROM fact_orders)
    ),
    (
      'fact_marketing_daily: spend < 0',
      (SELECT count(*) FILTER (spend < 0) FROM fact_marketing_daily)
    )
) AS counts(check_name, bad_rows)
