-- Normal TMAX per station and calendar day over 1991-2020.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
)
SELECT id, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       count(*) AS years, avg(value / 10) AS mean_tmax, stddev_pop(value / 10) AS std_tmax,
       min(value / 10) AS min_tmax, max(value / 10) AS max_tmax
FROM good
WHERE element = 'TMAX' AND year(date) BETWEEN 1991 AND 2020
GROUP BY id, month(date), day(date)
