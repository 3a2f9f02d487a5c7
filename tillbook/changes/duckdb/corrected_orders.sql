SELECT
  side, transaction_id,
  min(customer_id) AS customer_id,
  min(transaction_date) AS transaction_date,
  sum(invoice_value)::DECIMAL(18,2) AS order_revenue,
  sum(quantity)::BIGINT AS items_qty,
  count(DISTINCT product_sku) AS distinct_skus,
  count(DISTINCT customer_id) AS customer_variants,
  customer_variants > 1 AS is_customer_id_conflicted
FROM corrected_priced_lines
GROUP BY side, transaction_id
