-- Pooled statistics of event gaps and values over the analysis days.
WITH e AS (
  SELECT *, CAST(ts AS DATE) AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
o AS (
  SELECT day, value,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id, day ORDER BY ts, event_id))) // 1000000 AS gap
  FROM e
),
vals AS (
  SELECT 'gaps' AS field, CAST(coalesce(gap, 0) AS DOUBLE) AS v FROM o WHERE day < DATE '2024-01-25'
  UNION ALL SELECT 'values', value FROM o WHERE day < DATE '2024-01-25'
)
SELECT 'analysis' AS transform, field, count(*) AS count, avg(v) AS mean, var_pop(v) AS variance
FROM vals WHERE v IS NOT NULL GROUP BY field
