SELECT
  count(*) AS total_transactions,
  sum(if(gap >= 0.01, 1, 0))::BIGINT AS bad_transactions,
  max(gap)::DECIMAL(18,2) AS max_abs_diff,
  if(bad_transactions = 0, 'PASS', 'FAIL') AS check_status
FROM (
  SELECT
    abs(order_revenue - (SELECT sum(invoice_value) FROM fact_sales_line WHERE transaction_id = head.transaction_id))
    AS gap
  FROM fact_orders AS head
  SEMI JOIN fact_sales_line USING (transaction_id)
)
