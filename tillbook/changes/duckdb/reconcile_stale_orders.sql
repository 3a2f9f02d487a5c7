SELECT
  transaction_id,
  CASE
    WHEN stale.transaction_id IS NULL THEN 'no_order'
    WHEN fresh.transaction_id IS NULL THEN 'no_lines'
    WHEN stale.order_revenue IS DISTINCT FROM fresh.order_revenue THEN 'amount'
  END AS finding,
  stale.order_revenue,
  fresh.order_revenue AS line_revenue,
  (ifnull(stale.order_revenue, 0) - ifnull(fresh.order_revenue, 0))::DECIMAL(18,2) AS diff
FROM fact_orders AS stale
FULL JOIN incremental_fact_orders AS fresh USING (transaction_id)
WHERE transaction_id IS NOT NULL AND finding IS NOT NULL
