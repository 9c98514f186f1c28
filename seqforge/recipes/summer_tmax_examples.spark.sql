-- Summer maximum-temperature examples, one per station and year, written as a
-- user's SQL file in Spark's dialect.  Gaps come from LAG over each
-- station-year; farm_fingerprint is registered by the job that runs the file.
WITH selected AS (
  SELECT r.id, r.date, r.value, s.latitude, s.longitude, year(r.date) AS year
  FROM readings r
  JOIN stations s ON r.id = s.id
  WHERE r.date BETWEEN DATE'2010-01-01' AND DATE'2019-12-31'
    AND month(r.date) BETWEEN 6 AND 8
    AND r.element = 'TMAX'
    AND r.qflag IS NULL
    AND r.value IS NOT NULL AND r.value <> -9999
),
lagged AS (
  SELECT *,
         datediff(date, coalesce(lag(date) OVER station_year, date)) AS gap,
         row_number() OVER station_year AS pos
  FROM selected
  WINDOW station_year AS (PARTITION BY id, year ORDER BY date, value)
),
grouped AS (
  SELECT id, year, min(date) AS date, first(latitude) AS latitude, first(longitude) AS longitude,
         array_sort(collect_list(struct(pos, gap, value))) AS seq
  FROM lagged
  GROUP BY id, year
)
SELECT id, date, latitude, longitude,
       transform(seq, x -> CAST(x.gap AS BIGINT)) AS duration,
       transform(seq, x -> x.value / 10) AS temperature,
       CASE WHEN year < 2019 THEN 'analysis,training'
            WHEN abs(farm_fingerprint(id) % 100) < 50 THEN 'validation'
            ELSE 'testing' END AS mode
FROM grouped
