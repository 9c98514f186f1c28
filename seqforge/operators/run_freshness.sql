-- For every finished run, today's examples it holds whole, in part or not at all.
WITH f AS (
  SELECT path, string_split(path, '/') AS parts, list_position(string_split(path, '/'), 'training') AS pos
  FROM run_objects
),
runs AS (
  SELECT array_to_string(parts[1:pos + 1], '/') AS run,
         try_strptime(parts[pos + 1], '%Y-%m-%d-%H-%M-%S') AS run_time
  FROM f
  WHERE pos > 0 AND len(parts) = pos + 2 AND parts[pos + 2] = '_SUCCESS'
    AND regexp_full_match(parts[pos + 1], '\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}')
),
sel AS (
  SELECT r.id, year(r.date) AS yr, CAST(r.loaded_at AS TIMESTAMP) AS loaded_at
  FROM readings r JOIN stations s ON s.id = r.id
  WHERE r.element = 'TMAX' AND r.qflag IS NULL AND r.value IS NOT NULL AND r.value <> -9999
    AND year(r.date) BETWEEN 2010 AND 2019 AND month(r.date) BETWEEN 6 AND 8
),
per AS (
  SELECT u.run, u.run_time, s.id, s.yr, count(s.id) AS n, count(s.id) FILTER (WHERE s.loaded_at < u.run_time) AS seen
  FROM (SELECT DISTINCT * FROM runs WHERE run_time IS NOT NULL) u LEFT JOIN sel s ON true
  GROUP BY ALL
)
SELECT run, run_time,
       count(*) FILTER (WHERE n > 0 AND seen = n) AS current,
       count(*) FILTER (WHERE seen > 0 AND seen < n) AS outdated,
       count(*) FILTER (WHERE n > 0 AND seen = 0) AS missing,
       CAST(sum(n - seen) AS BIGINT) AS late_readings
FROM per GROUP BY run, run_time
