-- What the winning correction did to every corrected key.
WITH base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                          qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                          obs_time ASC NULLS FIRST) AS rn
    FROM readings WHERE value IS NOT NULL AND value <> -9999) t
  WHERE rn = 1
),
corr AS (SELECT DISTINCT * FROM corrections),
counts AS (SELECT id, date, element, count(*) AS corrections FROM corr GROUP BY id, date, element),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY corrected_at DESC, (value IS NULL) DESC,
                                          value DESC NULLS LAST, qflag ASC NULLS FIRST) AS rn
    FROM corr) t
  WHERE rn = 1
)
SELECT w.id, w.date, w.element, c.corrections, b.value AS base_value, w.value AS final_value,
       CASE WHEN w.value IS NULL THEN 'withdraw' WHEN b.id IS NULL THEN 'insert' ELSE 'update' END AS action,
       w.value - b.value AS delta
FROM win w
JOIN counts c ON c.id = w.id AND c.date = w.date AND c.element = w.element
LEFT JOIN base b ON b.id = w.id AND b.date = w.date AND b.element = w.element
