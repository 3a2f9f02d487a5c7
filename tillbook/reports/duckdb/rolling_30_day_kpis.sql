SELECT *, (round(10000 * revenue::DECIMAL(38,2) / nullif(100 * marketing_spend, 0)) / 100)::DECIMAL(18,2) AS roas
FROM (
  SELECT
    report_date,
    count(transaction_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    sum(order_revenue)::DECIMAL(18,2) AS revenue,
    (SELECT sum(spend) FROM fact_marketing_daily WHERE spend_date BETWEEN report_date - 29 AND report_date)
      ::DECIMAL(18,2) AS marketing_spend
  FROM (SELECT DISTINCT transaction_date AS report_date FROM undisputed_orders)
  JOIN undisputed_orders ON transaction_date BETWEEN report_date - 29 AND report_date
  GROUP BY report_date
)
