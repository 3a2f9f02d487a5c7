SELECT 'full' AS candidate, * EXCLUDE (sound_rows), bool_and(row_count = sound_rows) OVER () AS published
FROM key_faults
UNION ALL
SELECT 'screened', table_name, sound_rows, 0, 0, true FROM key_faults
