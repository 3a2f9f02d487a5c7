SELECT
  file_name,
  count(*) FILTER (record_no != 1) AS data_records,
  count(*) FILTER (record_no != 1 AND NOT is_good) AS bad_records,
  min(record_no) FILTER (record_no != 1 AND NOT is_good) AS first_bad_record,
  if(bad_records = 0, 'LOADED', 'REFUSED') AS load_status
FROM judged_sales_records
GROUP BY file_name
