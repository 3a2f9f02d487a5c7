SELECT
  record_id,
  file_name,
  fields[1] AS customerid,
  fields[2] AS transaction_id,
  fields[3] AS transaction_date,
  fields[4] AS product_sku,
  fields[5] AS product_description,
  fields[6] AS product_category,
  fields[7]::INT AS quantity,
  fields[8]::DECIMAL(12,4) AS avg_price,
  fields[9]::DECIMAL(12,4) AS delivery_charges,
  fields[10] AS coupon_status
FROM judged_sales_records
WHERE record_no != 1 AND file_name IN (SELECT file_name FROM audit_sales_csv_files WHERE load_status = 'LOADED')
