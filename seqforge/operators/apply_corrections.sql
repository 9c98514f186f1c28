-- Merged readings with the winning correction of each key upserted.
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
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, date, element
                                 ORDER BY corrected_at DESC, (value IS NULL) DESC,
                                          value DESC NULLS LAST, qflag ASC NULLS FIRST) AS rn
    FROM corr) t
  WHERE rn = 1
)
SELECT coalesce(b.id, w.id) AS id, coalesce(b.date, w.date) AS date,
       coalesce(b.element, w.element) AS element,
       CASE WHEN w.id IS NOT NULL THEN w.value ELSE b.value END AS value,
       b.mflag,
       CASE WHEN w.id IS NOT NULL THEN w.qflag ELSE b.qflag END AS qflag,
       b.sflag, b.obs_time,
       CASE WHEN w.id IS NOT NULL THEN w.corrected_at ELSE b.loaded_at END AS updated_at,
       w.id IS NOT NULL AS corrected
FROM base b
FULL OUTER JOIN win w ON b.id = w.id AND b.date = w.date AND b.element = w.element
WHERE w.id IS NULL OR w.value IS NOT NULL
