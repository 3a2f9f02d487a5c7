SELECT customer_id, min(location) AS location, min(gender) AS gender FROM dim_customer GROUP BY ALL
