-- Customers per month of first purchase and number of months since. Undated orders show under a null index.
SELECT
  cohort_month,
  CAST(months_between(active_month, cohort_month) AS INT) AS month_index,
  count(*) AS active_customers
FROM {active_months}
LATERAL VIEW explode(IF(has_undated_order, array_append(months, NULL), months)) AS active_month
GROUP BY ALL
