SELECT
  transaction_id, product_sku, customer_id, transaction_date, quantity, avg_price, delivery_charges, gst_rate,
  discount::DECIMAL(10,4) AS discount_rate_applied,
  invoice_value
FROM priced_lines
