-- One row per station-day with good TMAX, TMIN and PRCP in natural units.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
)
SELECT id, date,
       max(CASE WHEN element = 'TMAX' THEN value / divisor END) AS tmax,
       max(CASE WHEN element = 'TMIN' THEN value / divisor END) AS tmin,
       max(CASE WHEN element = 'PRCP' THEN value / divisor END) AS prcp
FROM good JOIN element_codes USING (element)
WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY id, date
