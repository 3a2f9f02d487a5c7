SELECT *
FROM (
  SELECT 'vw_exec_kpis', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM exec_kpis))
  UNION ALL
  SELECT 'vw_monthly_revenue_new_vs_existing', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM monthly_revenue_new_vs_existing))
  UNION ALL
  SELECT 'vw_cohort_retention', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM cohort_retention))
  UNION ALL
  SELECT 'vw_cohort_retention_rates', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM cohort_retention_rates))
  UNION ALL
  SELECT 'vw_month1_retention_trend', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM month1_retention_trend))
  UNION ALL
  SELECT 'vw_month1_retention_summary', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM month1_retention_summary))
  UNION ALL
  SELECT 'vw_monthly_marketing_efficiency', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM monthly_marketing_efficiency))
  UNION ALL
  SELECT 'vw_marketing_summary', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM marketing_summary))
  UNION ALL
  SELECT 'vw_customer_lifetime_stats', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM customer_lifetime_stats))
  UNION ALL
  SELECT 'vw_repeat_revenue_split', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM repeat_revenue_split))
  UNION ALL
  SELECT 'vw_customer_order_buckets', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM customer_order_buckets))
  UNION ALL
  SELECT 'vw_customer_repeat_summary', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM customer_repeat_summary))
  UNION ALL
  SELECT 'vw_repeat_revenue_summary', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM repeat_revenue_summary))
  UNION ALL
  SELECT 'vw_customer_avg_orders', count(*), ifnull(sum(nulls), 0)::BIGINT
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM customer_avg_orders))
) AS census(view_name, row_count, null_values)
