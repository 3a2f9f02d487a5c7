SELECT
  customer_variants,
  is_customer_id_conflicted,
  count(*) AS orders,
  sum(order_revenue)::DECIMAL(18,2) AS revenue,
  count(*) / (SELECT count(*) FROM fact_orders) AS order_share,
  revenue / (SELECT nullif(sum(order_revenue), 0) FROM fact_orders) AS revenue_share
FROM fact_orders
GROUP BY customer_variants, is_customer_id_conflicted
