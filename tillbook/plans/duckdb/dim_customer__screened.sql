SELECT * FROM dim_customer
WHERE customer_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
