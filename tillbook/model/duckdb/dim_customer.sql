SELECT * FROM stg_customer_data
