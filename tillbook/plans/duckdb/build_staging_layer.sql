SELECT *
FROM (
  SELECT
    'stg_online_sales', (SELECT count(*) FROM online_sales),
    count(*), ifnull(sum(nulls), 0)::BIGINT, count(*) FILTER (nulls = 0)
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM stg_online_sales))
  UNION ALL
  SELECT
    'stg_customer_data', (SELECT count(*) FROM customer_data),
    count(*), ifnull(sum(nulls), 0)::BIGINT, count(*) FILTER (nulls = 0)
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM stg_customer_data))
  UNION ALL
  SELECT
    'stg_discount_coupon', (SELECT count(*) FROM discount_coupon),
    count(*), ifnull(sum(nulls), 0)::BIGINT, count(*) FILTER (nulls = 0)
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM stg_discount_coupon))
  UNION ALL
  SELECT
    'stg_tax_amount', (SELECT count(*) FROM tax_amount),
    count(*), ifnull(sum(nulls), 0)::BIGINT, count(*) FILTER (nulls = 0)
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM stg_tax_amount))
  UNION ALL
  SELECT
    'stg_marketing_spend', (SELECT count(*) FROM marketing_spend),
    count(*), ifnull(sum(nulls), 0)::BIGINT, count(*) FILTER (nulls = 0)
  FROM (SELECT len(cells) - list_count(cells) AS nulls
    FROM (SELECT [UNPACK(COLUMNS(*)::TEXT)] AS cells FROM stg_marketing_spend))
) AS census(table_name, raw_rows, staging_rows, null_values, complete_rows)
