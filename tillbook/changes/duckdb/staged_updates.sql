SELECT
  nullif(trim(customerid, ' '), '') AS customer_id,
  array_to_string(
    [
      if(regexp_matches(run, '[\pL\pN]'), upper(run[1]) || lower(run[2:]), run)
      FOR run IN regexp_extract_all(trim(gender, ' '), '[\pL\pN]+|[^\pL\pN]+')
    ],
    ''
  ) AS gender,
  nullif(trim(location, ' '), '') AS location,
  tenure_months,
  update_id, changed_at
FROM customer_updates
