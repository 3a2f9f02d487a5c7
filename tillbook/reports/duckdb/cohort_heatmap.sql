SELECT
  cohort_month,
  cohort_customers,
  ifnull(max(retention_pct) FILTER (month_index = 1), if(observed >= 1, 0, NULL))::DECIMAL(18,2) AS month_1,
  ifnull(max(retention_pct) FILTER (month_index = 2), if(observed >= 2, 0, NULL))::DECIMAL(18,2) AS month_2,
  ifnull(max(retention_pct) FILTER (month_index = 3), if(observed >= 3, 0, NULL))::DECIMAL(18,2) AS month_3,
  ifnull(max(retention_pct) FILTER (month_index = 4), if(observed >= 4, 0, NULL))::DECIMAL(18,2) AS month_4,
  ifnull(max(retention_pct) FILTER (month_index = 5), if(observed >= 5, 0, NULL))::DECIMAL(18,2) AS month_5,
  ifnull(max(retention_pct) FILTER (month_index = 6), if(observed >= 6, 0, NULL))::DECIMAL(18,2) AS month_6
FROM (
  SELECT *, datediff('month', cohort_month, (SELECT max(month_start_date) FROM dated_customer_orders)) AS observed
  FROM cohort_retention_rates
)
GROUP BY cohort_month, cohort_customers, observed
