SELECT * FROM fact_orders
WHERE transaction_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
