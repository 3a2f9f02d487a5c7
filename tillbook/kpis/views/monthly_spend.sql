-- Marketing spend per calendar month, over both channels.
SELECT trunc(spend_date, 'month') AS month_start_date, CAST(sum(spend) AS DECIMAL(18,2)) AS marketing_spend
FROM {fact_marketing_daily}
GROUP BY ALL
