SELECT
  nullif(trim("month", ' '), '') AS month_name,
  list_position([lower(strftime(make_date(2000, m, 1), '%b')) FOR m IN range(1, 13)], lower(month_name)) AS month_num,
  nullif(trim(product_category, ' '), '') AS product_category,
  nullif(trim(coupon_code, ' '), '') AS coupon_code,
  discount_pct
FROM discount_coupon
