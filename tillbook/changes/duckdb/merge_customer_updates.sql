SELECT *, NULL AS update_id FROM dim_customer ANTI JOIN staged_updates USING (customer_id)
UNION ALL
SELECT * EXCLUDE (changed_at)
FROM staged_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
