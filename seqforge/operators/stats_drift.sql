-- Per field and year of the analysis examples: statistics and shift from all years.
WITH sel AS (
  SELECT r.id, r.date, r.value, s.latitude, s.longitude
  FROM readings r JOIN stations s ON s.id = r.id
  WHERE r.element = 'TMAX' AND r.qflag IS NULL AND r.value IS NOT NULL AND r.value <> -9999
    AND year(r.date) BETWEEN 2010 AND 2019 AND month(r.date) BETWEEN 6 AND 8
),
ordered AS (
  SELECT *, CAST(year(date) AS INTEGER) AS yr,
         date - lag(date) OVER (PARTITION BY id, year(date) ORDER BY date, value) AS gap,
         row_number() OVER (PARTITION BY id, year(date) ORDER BY date, value) AS pos
  FROM sel
),
ex AS (
  SELECT id, yr, min(date) AS date, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         list(CAST(coalesce(gap, 0) AS BIGINT) ORDER BY pos) AS duration,
         list(value / 10 ORDER BY pos) AS temperature
  FROM ordered GROUP BY id, yr
),
vals AS (
  SELECT 'latitude' AS field, yr, latitude AS v FROM ex WHERE yr < 2019
  UNION ALL SELECT 'longitude', yr, longitude FROM ex WHERE yr < 2019
  UNION ALL SELECT 'duration', yr, CAST(unnest(duration) AS DOUBLE) FROM ex WHERE yr < 2019
  UNION ALL SELECT 'temperature', yr, unnest(temperature) FROM ex WHERE yr < 2019
),
y AS (SELECT field, yr, count(*) AS n, avg(v) AS m, var_pop(v) AS s FROM vals GROUP BY field, yr),
a AS (SELECT field, avg(v) AS am, var_pop(v) AS av FROM vals GROUP BY field)
SELECT y.field, y.yr AS year, y.n AS count, y.m AS mean, y.s AS variance,
       CASE WHEN a.av <> 0 THEN (y.m - a.am) / sqrt(a.av) END AS shift
FROM y JOIN a ON a.field = y.field
