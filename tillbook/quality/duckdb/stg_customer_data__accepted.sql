SELECT * EXCLUDE variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS variants
  FROM (SELECT DISTINCT * FROM stg_customer_data)
)
WHERE variants = 1 AND customer_id IS NOT NULL
