-- Selected summer TMAX readings with the previous selected date of the station-year.
WITH sel AS (
  SELECT r.id, r.date, r.value
  FROM readings r
  WHERE r.element = 'TMAX' AND r.qflag IS NULL AND r.value IS NOT NULL AND r.value <> -9999
    AND year(r.date) BETWEEN 2010 AND 2019 AND month(r.date) BETWEEN 6 AND 8
    AND r.id IN (SELECT id FROM stations)
)
SELECT id, date, value,
       lag(date) OVER (PARTITION BY id, year(date) ORDER BY date, value) AS date_last,
       CAST(coalesce(date - lag(date) OVER (PARTITION BY id, year(date) ORDER BY date, value), 0) AS BIGINT) AS gap
FROM sel
