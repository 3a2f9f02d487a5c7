SELECT * EXCLUDE variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY product_category, month_num) AS variants
  FROM (SELECT DISTINCT * FROM stg_discount_coupon)
)
WHERE variants = 1 AND product_category IS NOT NULL AND month_num IS NOT NULL
  AND ifnull(discount_pct, 0) BETWEEN 0 AND 100
