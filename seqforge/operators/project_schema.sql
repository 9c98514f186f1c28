-- Examples with only the declared fields, cast to single precision.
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
)
SELECT id, date, CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
       CAST(duration AS FLOAT[]) AS duration, CAST(temperature AS FLOAT[]) AS temperature
FROM ex
