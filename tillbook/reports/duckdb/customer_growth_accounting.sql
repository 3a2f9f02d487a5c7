WITH activity AS (
  SELECT DISTINCT customer_id, month_start_date AS active_month, month_index FROM dated_customer_orders
),
moves AS (
  SELECT active_month, month_index, was_active
  FROM activity
  FULL JOIN
    (SELECT customer_id, (active_month + INTERVAL 1 MONTH)::DATE AS active_month, true AS was_active FROM activity)
    USING (customer_id, active_month)
)
SELECT
  active_month AS month_start_date,
  count(month_index) AS active_customers,
  count(*) FILTER (month_index = 0) AS new_customers,
  count(month_index) FILTER (was_active) AS retained_customers,
  count(*) FILTER (month_index > 0 AND was_active IS NULL) AS returned_customers,
  count(was_active) FILTER (month_index IS NULL) AS lapsed_customers
FROM (
  SELECT unnest(generate_series(min(active_month), max(active_month), INTERVAL 1 MONTH))::DATE AS active_month
  FROM activity
)
LEFT JOIN moves USING (active_month)
GROUP BY ALL
