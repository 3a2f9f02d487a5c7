SELECT * EXCLUDE (change_id) FROM merge_sales_corrections__delivered
