SELECT
  nullif(trim(product_category, ' '), '') AS product_category,
  if(regexp_full_match(number, '[+-]?[0-9]{1,3}(\.[0-9]+)?'), number::DECIMAL(30,20) * 0.01, NULL)::DECIMAL(8,6)
    AS gst_rate
FROM (SELECT *, trim(replace(gst, '%', ''), ' ') AS number FROM tax_amount)
