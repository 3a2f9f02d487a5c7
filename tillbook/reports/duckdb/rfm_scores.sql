SELECT
  *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
  SELECT
    customer_id,
    (DATE '2021-01-01' - max(transaction_date))::INT AS recency_days,
    count(*) AS frequency,
    ifnull(sum(order_revenue), 0)::DECIMAL(18,2) AS monetary
  FROM dated_customer_orders
  WHERE transaction_date < DATE '2021-01-01'
  GROUP BY customer_id
)
