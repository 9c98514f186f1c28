-- Training examples in (id, date) order cut into zero-padded batches of 128.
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
t AS (SELECT *, row_number() OVER (ORDER BY id, date) - 1 AS r FROM ex WHERE yr < 2019),
b AS (
  SELECT *, r // 128 AS batch_id, CAST(r % 128 AS INTEGER) AS slot,
         max(len(duration)) OVER (PARTITION BY r // 128) AS md,
         max(len(temperature)) OVER (PARTITION BY r // 128) AS mt
  FROM t
)
SELECT batch_id, slot, id, date, latitude, longitude,
       list_resize(CAST(duration AS DOUBLE[]), md, 0.0) AS duration,
       list_resize(temperature, mt, 0.0) AS temperature,
       CAST(len(duration) AS INTEGER) AS duration_length,
       CAST(len(temperature) AS INTEGER) AS temperature_length
FROM b
