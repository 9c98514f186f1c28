-- Station-days whose good TMAX is below the good TMIN.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
),
p AS (
  SELECT id, date, max(CASE WHEN element = 'TMAX' THEN value END) AS tx,
         max(CASE WHEN element = 'TMIN' THEN value END) AS tn
  FROM good WHERE element IN ('TMAX', 'TMIN') GROUP BY id, date
)
SELECT id, date, tx / 10 AS tmax, tn / 10 AS tmin, (tn - tx) / 10 AS difference
FROM p WHERE tx < tn
