SELECT
  month_start_date,
  product_category,
  (row_number() OVER (shelf ORDER BY revenue DESC, product_sku))::INT AS revenue_rank,
  product_sku,
  units,
  revenue,
  revenue / nullif(sum(revenue) OVER shelf, 0) AS revenue_share
FROM (
  SELECT
    date_trunc('month', transaction_date)::DATE AS month_start_date,
    product_category,
    product_sku,
    sum(quantity)::BIGINT AS units,
    sum(invoice_value)::DECIMAL(18,2) AS revenue
  FROM priced_lines
  WHERE COLUMNS(['transaction_date', 'product_sku', 'invoice_value', 'product_category']) IS NOT NULL
  GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY month_start_date, product_category)
QUALIFY revenue_rank <= 5
