WITH new_tax AS (
  SELECT
    change_id, effective_at, nullif(trim(product_category, ' '), '') AS category,
    if(regexp_full_match(number, '[+-]?[0-9]{1,3}(\.[0-9]+)?'), number::DECIMAL(30,20) * 0.01, NULL)::DECIMAL(8,6)
      AS rate
  FROM (SELECT *, trim(replace(gst, '%', ''), ' ') AS number FROM tax_changes)
), covered AS (
  SELECT
    *,
    (
      SELECT arg_max({'rate': rate}, (effective_at, change_id)) FROM new_tax
      WHERE category = line.product_category AND effective_at <= line.transaction_date
    ) AS tax_winner,
    (
      SELECT arg_max({'percent': discount_pct}, (effective_at, change_id)) FROM coupon_changes AS changed
      WHERE trim(changed.product_category, ' ') = line.product_category AND effective_at <= line.transaction_date
        AND lower(trim(changed."month", ' ')) = lower(strftime(line.transaction_date, '%b'))
    ) AS coupon_winner
  FROM stg_online_sales AS line
), matched AS (
  SELECT
    line.*,
    coalesce(tax_winner.rate, tax.gst_rate) AS gst_rate,
    coalesce(coupon_winner.percent, coupon.discount_pct, 0) AS offer
  FROM covered AS line
  LEFT JOIN stg_tax_amount AS tax ON tax.product_category = if(tax_winner IS NULL, line.product_category, NULL)
  LEFT JOIN stg_discount_coupon AS coupon
    ON coupon.product_category = if(coupon_winner IS NULL, line.product_category, NULL)
    AND month_num = month(transaction_date)
)
SELECT
  *,
  if(coupon_status IN ('Used', 'Clicked'), offer * 0.01, 0)::DECIMAL(6,5) AS discount,
  quantity * avg_price::DECIMAL(38,4) AS gross,
  (gross * (1 - discount) * (1 + ifnull(gst_rate, 0)) + ifnull(delivery_charges, 0))::DECIMAL(18,2) AS invoice_value
FROM matched
