SELECT
  month_index::INT AS month_index,
  count(*) AS cohorts,
  sum(cohort_size)::BIGINT AS eligible_customers,
  ifnull(sum(cell.active_customers), 0)::BIGINT AS active_customers,
  (round(10000 * ifnull(sum(cell.active_customers), 0) / sum(cohort_size)) / 100)::DECIMAL(18,2) AS retention_pct
FROM (
  SELECT
    cohort_month,
    active_customers AS cohort_size,
    unnest(
      generate_series(0, datediff('month', cohort_month, (SELECT max(month_start_date) FROM dated_customer_orders)))
    ) AS month_index
  FROM cohort_retention
  WHERE cohort_retention.month_index = 0
)
LEFT JOIN cohort_retention AS cell USING (cohort_month, month_index)
GROUP BY ALL
