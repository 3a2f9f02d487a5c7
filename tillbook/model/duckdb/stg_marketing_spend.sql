SELECT
  if(
    regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix("date", '/0000'),
    try_strptime("date", '%m/%d/%Y')::DATE,
    NULL
  ) AS spend_date,
  offline_spend,
  online_spend
FROM marketing_spend
