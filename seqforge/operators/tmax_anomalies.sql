-- Every good TMAX reading against its station's calendar-month normal.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
),
t AS (
  SELECT id, date, value / 10 AS tmax,
         avg(value / 10) OVER (PARTITION BY id, month(date)) AS m,
         stddev_pop(value / 10) OVER (PARTITION BY id, month(date)) AS s
  FROM good WHERE element = 'TMAX'
)
SELECT id, date, tmax, tmax - m AS anomaly,
       CASE WHEN s <> 0 THEN (tmax - m) / s END AS z,
       coalesce(abs(CASE WHEN s <> 0 THEN (tmax - m) / s END) > 4, false) AS outlier
FROM t
