-- One row per customer and month with an undisputed order. Guests are one null customer, undated orders one null month.
-- Orders are summed before the window runs, so it sees no more rows per customer than the calendar has months.
SELECT *, min(month_start_date) OVER (PARTITION BY customer_id) AS cohort_month
FROM (
  SELECT
    customer_id,
    trunc(transaction_date, 'month') AS month_start_date,
    count(transaction_id) AS orders,
    count(order_revenue) AS priced_orders,
    sum(order_revenue) AS revenue
  FROM {fact_orders}
  WHERE NOT is_customer_id_conflicted
  GROUP BY ALL
)
