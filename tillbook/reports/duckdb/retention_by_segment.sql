SELECT
  *,
  first(active_customers) OVER (PARTITION BY segment_type, segment_value, cohort_month ORDER BY month_index)
    AS cohort_customers,
  (round(10000 * active_customers / cohort_customers) / 100)::DECIMAL(18,2) AS retention_pct
FROM (
  SELECT segment_type, segment_value, cohort_month, month_index, count(DISTINCT customer_id) AS active_customers
  FROM (
    SELECT *, unnest(['location', 'gender']) AS segment_type, unnest([location, gender]) AS segment_value
    FROM dated_customer_orders
    LEFT JOIN listed_customers USING (customer_id)
  )
  WHERE month_index <= 6
  GROUP BY ALL
)
