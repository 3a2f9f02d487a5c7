-- One row per customer with an undisputed order, holding the months in which they bought, in ascending order.
-- The set is bounded by the calendar and is merged before the shuffle, however many orders a customer has.
SELECT
  customer_id,
  trunc(min(transaction_date), 'month') AS cohort_month,
  sort_array(collect_set(trunc(transaction_date, 'month'))) AS months,
  bool_or(transaction_date IS NULL) AS has_undated_order
FROM {fact_orders}
WHERE NOT is_customer_id_conflicted AND customer_id IS NOT NULL
GROUP BY customer_id
