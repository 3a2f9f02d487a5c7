WITH months AS (
  SELECT
    month_start_date,
    count(transaction_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(order_revenue)::DECIMAL(18,2) AS revenue,
    (round(100 * sum(order_revenue) / nullif(count(order_revenue), 0)) / 100)::DECIMAL(18,2) AS avg_order_value,
    ifnull(sum(order_revenue) FILTER (customer_id IS NOT NULL AND month_index = 0), 0)::DECIMAL(18,2) AS new_revenue,
    ifnull(sum(order_revenue) FILTER (customer_id IS NOT NULL AND month_index > 0), 0)::DECIMAL(18,2)
      AS existing_revenue,
    ifnull(sum(order_revenue) FILTER (customer_id IS NULL), 0)::DECIMAL(18,2) AS guest_revenue
  FROM undisputed_orders
  WHERE transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT
  months.*,
  trend.retention_pct AS month1_retention_pct,
  efficiency.roas,
  (months.revenue - previous.revenue)::DECIMAL(18,2) AS revenue_change
FROM months
LEFT JOIN month1_retention_trend AS trend ON trend.cohort_month = months.month_start_date
LEFT JOIN monthly_marketing_efficiency AS efficiency ON efficiency.month_start_date = months.month_start_date
LEFT JOIN months AS previous ON previous.month_start_date + INTERVAL 1 MONTH = months.month_start_date
