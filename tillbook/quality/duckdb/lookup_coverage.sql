SELECT *, line_rows * greatest(tax_matches, 1) * greatest(coupon_matches, 1) AS fact_rows
FROM (
  SELECT
    *,
    (SELECT count(*) FROM stg_tax_amount WHERE product_category = sold.product_category) AS tax_matches,
    (SELECT count(*) FROM stg_discount_coupon
    WHERE product_category = sold.product_category AND month_num = sold.month_num)
      AS coupon_matches
  FROM (
    SELECT product_category, month(transaction_date)::INT AS month_num, count(*) AS line_rows
    FROM stg_online_sales
    GROUP BY ALL
  ) AS sold
)
