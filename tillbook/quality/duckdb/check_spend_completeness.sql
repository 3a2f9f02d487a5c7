SELECT *, if(bad_rows = 0, 'PASS', 'FAIL') AS check_status
FROM (
  VALUES
    (
      'fact_marketing_daily: spend_date missing Online or Offline',
      (
        SELECT count(*) FILTER (n != 2)
        FROM (SELECT count(DISTINCT channel) AS n FROM fact_marketing_daily GROUP BY spend_date)
      )
    ),
    (
      'fact_marketing_daily: unknown channel value',
      (SELECT count(*) FILTER (channel NOT IN ('Online', 'Offline')) FROM fact_marketing_daily)
    )
) AS counts(check_name, bad_rows)
