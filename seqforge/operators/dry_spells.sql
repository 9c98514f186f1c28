-- Longest run of zero-precipitation days per station-year (runs belong to their start year).
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
),
prcp AS (SELECT id, date, value FROM good WHERE element = 'PRCP'),
dry AS (
  SELECT id, date,
         CAST(date - DATE '1970-01-01' AS BIGINT) - row_number() OVER (PARTITION BY id ORDER BY date) AS grp
  FROM prcp WHERE value = 0
),
runs AS (SELECT id, min(date) AS start_date, count(*) AS days FROM dry GROUP BY id, grp),
best AS (
  SELECT id, CAST(year(start_date) AS INTEGER) AS year, days, start_date,
         row_number() OVER (PARTITION BY id, year(start_date) ORDER BY days DESC, start_date) AS rk
  FROM runs
),
years AS (SELECT DISTINCT id, CAST(year(date) AS INTEGER) AS year FROM prcp)
SELECT y.id, y.year, CAST(coalesce(b.days, 0) AS INTEGER) AS longest_days, b.start_date
FROM years y LEFT JOIN best b ON b.id = y.id AND b.year = y.year AND b.rk = 1
