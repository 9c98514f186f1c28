-- The state of every key at each moment something about it became known, in unbroken periods.
WITH usable AS (SELECT * FROM readings WHERE value IS NOT NULL AND value <> -9999),
moments AS (
  SELECT id, date, element, loaded_at AS t FROM usable
  UNION SELECT id, date, element, corrected_at FROM corrections
),
base AS (
  SELECT m.id, m.date, m.element, m.t, r.value, r.qflag
  FROM moments m JOIN usable r ON r.id = m.id AND r.date = m.date AND r.element = m.element AND r.loaded_at <= m.t
  QUALIFY row_number() OVER (PARTITION BY m.id, m.date, m.element, m.t
                             ORDER BY r.loaded_at DESC, r.sflag ASC NULLS LAST, r.value ASC, r.qflag ASC NULLS FIRST) = 1
),
win AS (
  SELECT m.id, m.date, m.element, m.t, c.value, c.qflag
  FROM moments m JOIN corrections c
    ON c.id = m.id AND c.date = m.date AND c.element = m.element AND c.corrected_at <= m.t
  QUALIFY row_number() OVER (PARTITION BY m.id, m.date, m.element, m.t
                             ORDER BY c.corrected_at DESC, (c.value IS NULL) DESC, c.value DESC,
                                      c.qflag ASC NULLS FIRST) = 1
),
states AS (
  SELECT m.*, CASE WHEN w.id IS NOT NULL THEN w.value ELSE b.value END AS value,
         CASE WHEN w.id IS NULL THEN b.qflag WHEN w.value IS NOT NULL THEN w.qflag END AS qflag
  FROM moments m
  LEFT JOIN base b ON b.id = m.id AND b.date = m.date AND b.element = m.element AND b.t = m.t
  LEFT JOIN win w ON w.id = m.id AND w.date = m.date AND w.element = m.element AND w.t = m.t
),
changes AS (
  SELECT * FROM states
  WINDOW k AS (PARTITION BY id, date, element ORDER BY t)
  QUALIFY row_number() OVER k = 1
       OR value IS DISTINCT FROM lag(value) OVER k OR qflag IS DISTINCT FROM lag(qflag) OVER k
),
periods AS (
  SELECT *, lead(t) OVER (PARTITION BY id, date, element ORDER BY t) AS valid_to FROM changes
)
SELECT id, date, element, value, qflag, t AS valid_from, valid_to FROM periods WHERE value IS NOT NULL
