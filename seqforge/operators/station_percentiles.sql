-- Exact TMAX percentiles per station and calendar month (linear interpolation).
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
)
SELECT id, CAST(month(date) AS INTEGER) AS month, count(*) AS n,
       quantile_cont(value / 10, 0.1) AS p10, quantile_cont(value / 10, 0.5) AS p50,
       quantile_cont(value / 10, 0.9) AS p90
FROM good WHERE element = 'TMAX'
GROUP BY id, month(date)
