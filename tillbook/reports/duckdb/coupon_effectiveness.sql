SELECT
  coupon_code,
  count(*) AS eligible_lines,
  count(*) FILTER (coupon_status = 'Used') AS used_lines,
  count(*) FILTER (coupon_status = 'Clicked') AS clicked_lines,
  (used_lines + clicked_lines) / eligible_lines AS take_up_rate,
  count(DISTINCT customer_id) FILTER (coupon_status IN ('Used', 'Clicked')) AS customers,
  ifnull(sum(invoice_value) FILTER (coupon_status IN ('Used', 'Clicked')), 0)::DECIMAL(18,2) AS revenue,
  ifnull(sum(gross * discount), 0)::DECIMAL(18,2) AS discount_amount
FROM priced_lines
WHERE coupon_code IS NOT NULL
GROUP BY coupon_code
