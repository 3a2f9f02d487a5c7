SELECT * EXCLUDE (side) FROM corrected_orders WHERE side = 'after'
