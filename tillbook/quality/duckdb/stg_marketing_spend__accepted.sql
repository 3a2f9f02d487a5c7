SELECT * EXCLUDE variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY spend_date) AS variants
  FROM (SELECT DISTINCT * FROM stg_marketing_spend)
)
WHERE variants = 1 AND spend_date IS NOT NULL AND least(offline_spend, online_spend, 0) = 0
  AND spend_date IN (SELECT transaction_date FROM stg_online_sales__accepted)
