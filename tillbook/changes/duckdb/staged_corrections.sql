SELECT
  nullif(trim(customerid, ' '), '') AS customer_id,
  nullif(trim(transaction_id, ' '), '') AS transaction_id,
  if(
    regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(transaction_date, '/0000'),
    try_strptime(transaction_date, '%m/%d/%Y')::DATE,
    NULL
  ) AS transaction_date,
  nullif(trim(COLUMNS('^product_'), ' '), ''),
  quantity,
  avg_price,
  delivery_charges,
  coalesce(
    MAP {
      'used': 'Used', 'yes': 'Used', 'y': 'Used', 'clicked': 'Clicked',
      'not used': 'Not Used', 'no': 'Not Used', 'n': 'Not Used'
    }[lower(trim(coupon_status, ' '))],
    trim(coupon_status, ' ')
  ) AS coupon_status,
  change_id, changed_at, is_deleted, received_at
FROM sales_corrections
