SELECT
  sold_on AS "date",
  year(sold_on)::INT AS "year",
  month(sold_on)::INT AS month_num,
  strftime(sold_on, '%b') AS month_name,
  strftime(sold_on, '%Y-%m') AS year_month,
  date_trunc('month', sold_on)::DATE AS month_start_date
FROM (SELECT DISTINCT transaction_date AS sold_on FROM stg_online_sales)
