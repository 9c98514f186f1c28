-- Monthly climate summary per station and element in natural units.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
)
SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, element,
       count(*) AS days, avg(value / divisor) AS mean, min(value / divisor) AS min,
       max(value / divisor) AS max, sum(value / divisor) AS total, any_value(unit) AS unit
FROM good JOIN element_codes USING (element)
GROUP BY id, year(date), month(date), element
