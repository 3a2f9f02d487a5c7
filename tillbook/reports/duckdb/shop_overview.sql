SELECT
  min(transaction_date) AS first_sale_date,
  max(transaction_date) AS last_sale_date,
  count(*) AS sales_lines,
  count(DISTINCT product_category) AS categories,
  count(DISTINCT customer_id) AS customers,
  (SELECT count(*) FROM fact_orders) AS orders,
  (SELECT count(*) FROM fact_orders WHERE is_customer_id_conflicted) AS conflicted_orders,
  (SELECT sum(invoice_value) FROM fact_sales_line)::DECIMAL(18,2) AS invoiced_revenue,
  (SELECT count(DISTINCT spend_date) FROM stg_marketing_spend) AS spend_days
FROM stg_online_sales
