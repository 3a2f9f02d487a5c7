SELECT
  customer_id,
  lifetime_revenue,
  row_number() OVER richest_first AS revenue_rank,
  (sum(lifetime_revenue) OVER richest_first)::DECIMAL(18,2) AS cumulative_revenue,
  cumulative_revenue / nullif(sum(lifetime_revenue) OVER (), 0) AS cumulative_share,
  (1 + 10 * (revenue_rank - 1) // count(*) OVER ())::INT AS decile
FROM customer_lifetime_stats
WHERE customer_id IS NOT NULL AND lifetime_revenue IS NOT NULL
WINDOW richest_first AS (ORDER BY lifetime_revenue DESC, customer_id)
