SELECT
  *,
  [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
    FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
  ] AS fields,
  regexp_full_match(record_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){10}')
    AND (fields[7] IS NULL OR regexp_full_match(fields[7], '[+-]?[0-9]+') AND try_cast(fields[7] AS INT) IS NOT NULL)
    AND regexp_full_match(ifnull(fields[8], '0'), '[+-]?[0-9]{1,8}(\.[0-9]{1,4})?')
    AND regexp_full_match(ifnull(fields[9], '0'), '[+-]?[0-9]{1,8}(\.[0-9]{1,4})?') AS is_good
FROM sales_csv_records
