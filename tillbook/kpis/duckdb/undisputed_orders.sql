SELECT
  *,
  date_trunc('month', transaction_date)::DATE AS month_start_date,
  min(month_start_date) OVER (PARTITION BY customer_id) AS cohort_month,
  datediff('month', cohort_month, month_start_date)::INT AS month_index
FROM fact_orders
WHERE customer_variants <= 1
