SELECT
  date_trunc('month', transaction_date)::DATE AS month_start_date,
  count(transaction_id) FILTER (side = 'before') AS orders_before,
  count(transaction_id) FILTER (side = 'after') AS orders_after,
  ifnull(sum(order_revenue) FILTER (side = 'before'), 0)::DECIMAL(18,2) AS revenue_before,
  ifnull(sum(order_revenue) FILTER (side = 'after'), 0)::DECIMAL(18,2) AS revenue_after,
  (revenue_after - revenue_before)::DECIMAL(18,2) AS revenue_change
FROM corrected_orders
WHERE NOT is_customer_id_conflicted
GROUP BY month_start_date
