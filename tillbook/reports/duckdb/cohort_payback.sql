SELECT
  cohort_month,
  month_index,
  first(active) OVER so_far AS cohort_customers,
  revenue,
  (sum(revenue) OVER so_far)::DECIMAL(18,2) AS cumulative_revenue,
  (round(100 * cumulative_revenue / nullif(cohort_customers, 0)) / 100)::DECIMAL(18,2) AS revenue_per_customer,
  acquisition_spend,
  (round(100 * acquisition_spend / nullif(cohort_customers, 0)) / 100)::DECIMAL(18,2) AS cost_per_customer,
  cumulative_revenue >= acquisition_spend AS paid_back
FROM (
  SELECT
    cohort_month,
    month_index,
    count(DISTINCT customer_id) AS active,
    ifnull(sum(order_revenue), 0)::DECIMAL(18,2) AS revenue,
    (SELECT sum(spend) FROM fact_marketing_daily WHERE date_trunc('month', spend_date) = cohort_month)
      ::DECIMAL(18,2) AS acquisition_spend
  FROM dated_customer_orders
  GROUP BY cohort_month, month_index
)
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_index)
