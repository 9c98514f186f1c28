-- Top ten station-years per year by mean summer TMAX.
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
  SELECT g.id, CAST(year(g.date) AS INTEGER) AS year, count(*) AS days, avg(g.value / 10) AS mean_tmax
  FROM good g
  WHERE g.element = 'TMAX' AND month(g.date) BETWEEN 6 AND 8
  GROUP BY g.id, year(g.date)
),
ranked AS (
  SELECT sy.*, s.name,
         CAST(row_number() OVER (PARTITION BY year ORDER BY mean_tmax DESC, sy.id ASC) AS INTEGER) AS rank
  FROM sy JOIN stations s ON s.id = sy.id
  WHERE days >= 60
)
SELECT year, rank, id, name, mean_tmax, days FROM ranked WHERE rank <= 10
