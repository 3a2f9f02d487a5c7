SELECT
  grouping(month_start_date, product_category, location)::INT AS rollup_level,
  month_start_date,
  product_category,
  location,
  count(DISTINCT transaction_id) AS orders,
  count(DISTINCT buyer) AS customers,
  sum(quantity)::BIGINT AS units,
  sum(invoice_value)::DECIMAL(18,2) AS revenue
FROM (
  SELECT
    line.*, date_trunc('month', line.transaction_date)::DATE AS month_start_date, head.customer_id AS buyer, location
  FROM priced_lines AS line
  JOIN undisputed_orders AS head USING (transaction_id)
  LEFT JOIN listed_customers ON listed_customers.customer_id = head.customer_id
)
GROUP BY CUBE (month_start_date, product_category, location)
HAVING count(*) > 0
