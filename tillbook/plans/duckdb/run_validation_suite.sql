SELECT 1 AS block, table_name AS check_name, diff AS measure, check_status FROM check_row_parity
UNION ALL
SELECT 2, 'revenue_reconciliation', bad_transactions, check_status FROM check_revenue_reconciliation
UNION ALL
SELECT 3, * FROM check_referential_integrity
UNION ALL
SELECT 4, * FROM check_keys
UNION ALL
SELECT 5, * FROM check_value_sanity
UNION ALL
SELECT 6, * FROM check_spend_completeness
