SELECT * FROM undisputed_orders WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
