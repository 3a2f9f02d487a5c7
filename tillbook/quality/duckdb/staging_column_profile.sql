SELECT
  table_name, column_name, raw[1] AS raw_nulls, staged[1] AS staged_nulls,
  raw[2] AS raw_distinct, staged[2] AS staged_distinct
FROM (
  VALUES
    ('online_sales', 'customerid',
      (SELECT [count(*) - count("customerid"), count(DISTINCT "customerid")] FROM online_sales),
      (SELECT [count(*) - count("customer_id"), count(DISTINCT "customer_id")] FROM stg_online_sales)),
    ('online_sales', 'transaction_id',
      (SELECT [count(*) - count("transaction_id"), count(DISTINCT "transaction_id")] FROM online_sales),
      (SELECT [count(*) - count("transaction_id"), count(DISTINCT "transaction_id")] FROM stg_online_sales)),
    ('online_sales', 'transaction_date',
      (SELECT [count(*) - count("transaction_date"), count(DISTINCT "transaction_date")] FROM online_sales),
      (SELECT [count(*) - count("transaction_date"), count(DISTINCT "transaction_date")] FROM stg_online_sales)),
    ('online_sales', 'product_sku',
      (SELECT [count(*) - count("product_sku"), count(DISTINCT "product_sku")] FROM online_sales),
      (SELECT [count(*) - count("product_sku"), count(DISTINCT "product_sku")] FROM stg_online_sales)),
    ('online_sales', 'product_description',
      (SELECT [count(*) - count("product_description"), count(DISTINCT "product_description")] FROM online_sales),
      (SELECT [count(*) - count("product_description"), count(DISTINCT "product_description")] FROM stg_online_sales)),
    ('online_sales', 'product_category',
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM online_sales),
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM stg_online_sales)),
    ('online_sales', 'coupon_status',
      (SELECT [count(*) - count("coupon_status"), count(DISTINCT "coupon_status")] FROM online_sales),
      (SELECT [count(*) - count("coupon_status"), count(DISTINCT "coupon_status")] FROM stg_online_sales)),
    ('customer_data', 'customerid',
      (SELECT [count(*) - count("customerid"), count(DISTINCT "customerid")] FROM customer_data),
      (SELECT [count(*) - count("customer_id"), count(DISTINCT "customer_id")] FROM stg_customer_data)),
    ('customer_data', 'gender',
      (SELECT [count(*) - count("gender"), count(DISTINCT "gender")] FROM customer_data),
      (SELECT [count(*) - count("gender"), count(DISTINCT "gender")] FROM stg_customer_data)),
    ('customer_data', 'location',
      (SELECT [count(*) - count("location"), count(DISTINCT "location")] FROM customer_data),
      (SELECT [count(*) - count("location"), count(DISTINCT "location")] FROM stg_customer_data)),
    ('discount_coupon', 'month',
      (SELECT [count(*) - count("month"), count(DISTINCT "month")] FROM discount_coupon),
      (SELECT [count(*) - count("month_num"), count(DISTINCT "month_num")] FROM stg_discount_coupon)),
    ('discount_coupon', 'product_category',
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM discount_coupon),
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM stg_discount_coupon)),
    ('discount_coupon', 'coupon_code',
      (SELECT [count(*) - count("coupon_code"), count(DISTINCT "coupon_code")] FROM discount_coupon),
      (SELECT [count(*) - count("coupon_code"), count(DISTINCT "coupon_code")] FROM stg_discount_coupon)),
    ('tax_amount', 'product_category',
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM tax_amount),
      (SELECT [count(*) - count("product_category"), count(DISTINCT "product_category")] FROM stg_tax_amount)),
    ('tax_amount', 'gst',
      (SELECT [count(*) - count("gst"), count(DISTINCT "gst")] FROM tax_amount),
      (SELECT [count(*) - count("gst_rate"), count(DISTINCT "gst_rate")] FROM stg_tax_amount)),
    ('marketing_spend', 'date',
      (SELECT [count(*) - count("date"), count(DISTINCT "date")] FROM marketing_spend),
      (SELECT [count(*) - count("spend_date"), count(DISTINCT "spend_date")] FROM stg_marketing_spend))
) AS profiles(table_name, column_name, raw, staged)
