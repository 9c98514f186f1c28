-- Runs of three or more consecutive days with good TMAX of 30 degC or more.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
),
hot AS (
  SELECT id, date, value,
         CAST(date - DATE '1970-01-01' AS BIGINT) - row_number() OVER (PARTITION BY id ORDER BY date) AS grp
  FROM good WHERE element = 'TMAX' AND value >= 300
)
SELECT id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(value) / 10 AS peak
FROM hot GROUP BY id, grp HAVING count(*) >= 3
