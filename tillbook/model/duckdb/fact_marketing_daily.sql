SELECT
  spend_date,
  unnest(['Offline', 'Online']) AS channel,
  unnest([offline_spend, online_spend])::DECIMAL(18,2) AS spend
FROM stg_marketing_spend
