SELECT * FROM fact_marketing_daily
WHERE spend_date IS NOT NULL AND channel IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY spend_date, channel) = 1
