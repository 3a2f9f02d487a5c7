SELECT
  customer_id,
  (row_number() OVER timeline)::INT AS version,
  location,
  changed_at AS valid_from,
  lead(changed_at) OVER timeline AS valid_to,
  valid_to IS NULL AS is_current
FROM (
  SELECT *
  FROM (
    SELECT customer_id, NULL AS changed_at, min(location) AS location FROM stg_customer_data GROUP BY customer_id
    UNION ALL
    SELECT customer_id, changed_at, last(location ORDER BY update_id) FROM staged_updates GROUP BY ALL
  )
  WHERE customer_id IS NOT NULL
  QUALIFY [location] IS DISTINCT FROM lag([location]) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
