-- Station-year summer TMAX means averaged on a five-degree grid.
WITH good AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1 AND qflag IS NULL
),
sy AS (
  SELECT g.id, CAST(year(g.date) AS INTEGER) AS year, avg(g.value / 10) AS m
  FROM good g
  WHERE g.element = 'TMAX' AND month(g.date) BETWEEN 6 AND 8
  GROUP BY g.id, year(g.date)
)
SELECT CAST(floor(s.latitude / 5) * 5 AS INTEGER) AS cell_lat,
       CAST(floor(s.longitude / 5) * 5 AS INTEGER) AS cell_lon,
       sy.year, count(*) AS stations, avg(sy.m) AS mean_tmax, min(sy.m) AS min_tmax, max(sy.m) AS max_tmax
FROM sy JOIN stations s ON s.id = sy.id
GROUP BY 1, 2, 3
