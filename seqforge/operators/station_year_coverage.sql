-- Days with a good reading per station, year and element.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
)
SELECT id, CAST(year(date) AS INTEGER) AS year, element, count(DISTINCT date) AS days,
       CAST(dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS INTEGER) AS days_in_year,
       count(DISTINCT date) / dayofyear(make_date(CAST(year(date) AS INTEGER), 12, 31)) AS coverage,
       min(date) AS first_date, max(date) AS last_date
FROM good
GROUP BY id, year(date), element
