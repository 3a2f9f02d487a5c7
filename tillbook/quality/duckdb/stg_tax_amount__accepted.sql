SELECT * EXCLUDE variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY product_category) AS variants
  FROM (SELECT DISTINCT * FROM stg_tax_amount)
)
WHERE variants = 1 AND product_category IS NOT NULL AND ifnull(gst_rate, 0) >= 0
