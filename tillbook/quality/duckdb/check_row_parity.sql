SELECT *, staging_rows - raw_rows AS diff, if(diff = 0, 'PASS', 'FAIL') AS check_status
FROM (
  VALUES
    ('online_sales', (SELECT count(*) FROM online_sales), (SELECT count(*) FROM stg_online_sales)),
    ('customer_data', (SELECT count(*) FROM customer_data), (SELECT count(*) FROM stg_customer_data)),
    ('discount_coupon', (SELECT count(*) FROM discount_coupon), (SELECT count(*) FROM stg_discount_coupon)),
    ('tax_amount', (SELECT count(*) FROM tax_amount), (SELECT count(*) FROM stg_tax_amount)),
    ('marketing_spend', (SELECT count(*) FROM marketing_spend), (SELECT count(*) FROM stg_marketing_spend))
) AS counts(table_name, raw_rows, staging_rows)
