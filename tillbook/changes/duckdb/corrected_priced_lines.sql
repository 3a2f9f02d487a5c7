SELECT
  line.*,
  gst_rate,
  coupon_code,
  if(coupon_status IN ('Used', 'Clicked'), ifnull(discount_pct, 0) * 0.01, 0)::DECIMAL(6,5) AS discount,
  quantity * avg_price::DECIMAL(38,4) AS gross,
  (gross * (1 - discount) * (1 + ifnull(gst_rate, 0)) + ifnull(delivery_charges, 0))::DECIMAL(18,2) AS invoice_value
FROM corrected_lines AS line
LEFT JOIN stg_tax_amount USING (product_category)
LEFT JOIN stg_discount_coupon AS coupon
  ON coupon.product_category = line.product_category AND month_num = month(transaction_date)
