SELECT *, if(bad_rows = 0, 'PASS', 'FAIL') AS check_status
FROM (
  VALUES
    (
      'fact_sales_line: NULL transaction_id',
      (SELECT count(*) - count(transaction_id) FROM fact_sales_line)
    ),
    (
      'fact_sales_line: NULL product_sku',
      (SELECT count(*) - count(product_sku) FROM fact_sales_line)
    ),
    (
      'fact_sales_line: duplicate (transaction_id, product_sku)',
      (
        SELECT count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM fact_sales_line GROUP BY transaction_id, product_sku)
      )
    ),
    (
      'fact_orders: duplicate transaction_id',
      (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM fact_orders GROUP BY transaction_id))
    ),
    (
      'fact_marketing_daily: duplicate (spend_date, channel)',
      (
        SELECT count(*) FILTER (n > 1)
        FROM (SELECT count(*) AS n FROM fact_marketing_daily GROUP BY spend_date, channel)
      )
    ),
    (
      'dim_customer: duplicate customer_id',
      (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM dim_customer GROUP BY customer_id))
    )
) AS counts(check_name, bad_rows)
