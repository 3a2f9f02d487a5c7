SELECT
  date_trunc('month', transaction_date)::DATE AS month_start_date,
  product_category,
  count(*) AS line_rows,
  sum(gross)::DECIMAL(18,2) AS gross_amount,
  sum(gross * discount)::DECIMAL(18,2) AS discount_amount,
  sum((gross - gross * discount) * ifnull(gst_rate, 0))::DECIMAL(18,2) AS gst_amount,
  sum(ifnull(delivery_charges, 0))::DECIMAL(18,2) AS delivery_amount,
  sum(invoice_value)::DECIMAL(18,2) AS revenue,
  (revenue - (gross_amount - discount_amount + gst_amount + delivery_amount))::DECIMAL(18,2) AS rounding_difference
FROM priced_lines
WHERE invoice_value IS NOT NULL
GROUP BY month_start_date, product_category
