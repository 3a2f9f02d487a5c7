SELECT
  month_start_date,
  sum(line_rows)::BIGINT AS line_rows,
  ifnull(sum(line_revenue), 0)::DECIMAL(18,2) AS line_revenue,
  ifnull(sum(breakdown_revenue), 0)::DECIMAL(18,2) AS breakdown_revenue,
  ifnull(sum(discount_amount), 0)::DECIMAL(18,2) AS breakdown_discount,
  ifnull(sum(order_revenue), 0)::DECIMAL(18,2) AS order_revenue,
  count(unlisted_customer) AS unlisted_orders,
  ifnull(sum(kpi_revenue), 0)::DECIMAL(18,2) AS kpi_revenue,
  ifnull(sum(active_customers), 0)::BIGINT AS new_customers
FROM (
  SELECT date_trunc('month', transaction_date)::DATE AS month_start_date, 1 AS line_rows, invoice_value AS line_revenue
  FROM fact_sales_line__merged
  UNION ALL BY NAME
  SELECT month_start_date, revenue AS breakdown_revenue, discount_amount FROM invoice_breakdown__merged
  UNION ALL BY NAME
  SELECT date_trunc('month', transaction_date)::DATE AS month_start_date, order_revenue FROM fact_orders__merged
  UNION ALL BY NAME
  SELECT month_start_date, customer_id AS unlisted_customer
  FROM undisputed_orders__merged ANTI JOIN merge_customer_updates USING (customer_id)
  UNION ALL BY NAME
  SELECT month_start_date, revenue AS kpi_revenue FROM monthly_marketing_efficiency__merged
  UNION ALL BY NAME
  SELECT cohort_month AS month_start_date, active_customers FROM cohort_retention__merged WHERE month_index = 0
)
GROUP BY month_start_date
