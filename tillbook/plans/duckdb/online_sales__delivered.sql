SELECT * FROM online_sales
UNION ALL
SELECT * EXCLUDE (record_id, file_name) FROM load_sales_csv_files
