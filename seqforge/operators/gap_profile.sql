-- Gaps between successive selected summer readings per station-year.
WITH sel AS (
  SELECT r.id, r.date, r.value, s.latitude, s.longitude
  FROM readings r JOIN stations s ON s.id = r.id
  WHERE r.element = 'TMAX' AND r.qflag IS NULL AND r.value IS NOT NULL AND r.value <> -9999
    AND year(r.date) BETWEEN 2010 AND 2019 AND month(r.date) BETWEEN 6 AND 8
),
dd AS (SELECT DISTINCT id, CAST(year(date) AS INTEGER) AS yr, date FROM sel),
g AS (SELECT id, yr, date - lag(date) OVER (PARTITION BY id, yr ORDER BY date) AS gap FROM dd),
c AS (
  SELECT id, CAST(year(date) AS INTEGER) AS yr, count(*) AS readings,
         CAST(max(date) - min(date) AS INTEGER) AS span_days, count(DISTINCT date) AS nd
  FROM sel GROUP BY id, year(date)
)
SELECT c.id, c.yr AS year, c.readings, c.span_days, CAST(coalesce(max(g.gap), 0) AS INTEGER) AS max_gap,
       count(*) FILTER (WHERE g.gap > 1) AS gaps_over_1, c.readings - c.nd AS repeats
FROM c JOIN g ON g.id = c.id AND g.yr = c.yr
GROUP BY c.id, c.yr, c.readings, c.span_days, c.nd
