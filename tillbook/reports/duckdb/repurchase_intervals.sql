SELECT
  customer_id,
  count(*) AS purchase_days,
  min(transaction_date) AS first_purchase_date,
  arg_min(gap, transaction_date)::INT AS days_to_second,
  median(gap) AS median_gap_days,
  max(gap)::INT AS max_gap_days
FROM (
  SELECT *, lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) - transaction_date AS gap
  FROM (SELECT DISTINCT customer_id, transaction_date FROM dated_customer_orders)
)
GROUP BY customer_id
HAVING purchase_days > 1
