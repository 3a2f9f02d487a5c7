SELECT
  month_start_date,
  location,
  count(transaction_id) AS orders,
  count(DISTINCT sale.customer_id) AS customers,
  sum(order_revenue)::DECIMAL(18,2) AS revenue
FROM undisputed_orders AS sale
LEFT JOIN customer_location_history AS home
  ON home.customer_id = sale.customer_id
  AND ifnull(valid_from, TIMESTAMP '-infinity') <= transaction_date
  AND ifnull(valid_to, TIMESTAMP 'infinity') > transaction_date
WHERE transaction_date IS NOT NULL
GROUP BY ALL
