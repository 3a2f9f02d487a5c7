SELECT * EXCLUDE (side) FROM corrected_lines WHERE side = 'after'
