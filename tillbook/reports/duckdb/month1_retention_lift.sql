WITH cells AS (
  SELECT *, cohort_month <= DATE '2019-06-30' AS is_early
  FROM cohort_retention
  WHERE cohort_month >= DATE '2019-01-01' AND cohort_month < (SELECT max(month_start_date) FROM dated_customer_orders)
)
SELECT
  ifnull(sum(active_customers) FILTER (is_early AND month_index = 0), 0)::BIGINT AS early_customers,
  ifnull(sum(active_customers) FILTER (is_early AND month_index = 1), 0)::BIGINT AS early_returned,
  ifnull(sum(active_customers) FILTER (NOT is_early AND month_index = 0), 0)::BIGINT AS later_customers,
  ifnull(sum(active_customers) FILTER (NOT is_early AND month_index = 1), 0)::BIGINT AS later_returned,
  (round(10000 * early_returned / nullif(early_customers, 0)) / 100)::DECIMAL(18,2) AS early_pct,
  (round(10000 * later_returned / nullif(later_customers, 0)) / 100)::DECIMAL(18,2) AS later_pct,
  (later_returned / nullif(later_customers, 0)) / (nullif(early_returned, 0) / early_customers) - 1 AS relative_lift
FROM cells
