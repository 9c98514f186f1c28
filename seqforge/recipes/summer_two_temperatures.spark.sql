-- Summer days with both a maximum and a minimum temperature, one example per
-- station and year.  Reads the corrected readings and the stations.
WITH days AS (
  SELECT id, date,
         max(value) FILTER (WHERE element = 'TMAX') / 10 AS tmax,
         max(value) FILTER (WHERE element = 'TMIN') / 10 AS tmin
  FROM corrected_readings
  WHERE element IN ('TMAX', 'TMIN')
    AND date BETWEEN DATE'2010-01-01' AND DATE'2019-12-31'
    AND month(date) BETWEEN 6 AND 8
    AND qflag IS NULL
    AND value <> -9999
  GROUP BY id, date
  HAVING count(DISTINCT element) = 2
),
years AS (
  SELECT id, year(date) AS year, array_sort(collect_list(struct(date, tmax, tmin))) AS days
  FROM days
  GROUP BY id, year(date)
)
SELECT y.id, y.days[0].date AS date, s.latitude, s.longitude,
       transform(y.days, (d, i) -> datediff(d.date, y.days[greatest(i - 1, 0)].date)) AS duration,
       transform(y.days, d -> d.tmax) AS tmax,
       transform(y.days, d -> d.tmin) AS tmin,
       CASE WHEN y.year < 2019 THEN 'analysis,training'
            WHEN abs(farm_fingerprint(y.id) % 100) < 50 THEN 'validation'
            ELSE 'testing' END AS mode
FROM years y
JOIN stations s ON y.id = s.id
