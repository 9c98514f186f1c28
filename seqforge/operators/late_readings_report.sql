-- Delivery delay per station-year with the exact lower median.
WITH d AS (
  SELECT id, CAST(year(date) AS INTEGER) AS year,
         (epoch_us(loaded_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0 AS delay
  FROM readings
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id, year ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY id, year) AS n
  FROM d
)
SELECT id, year, any_value(n) AS readings, count(*) FILTER (WHERE delay > 30) AS late,
       count(*) FILTER (WHERE delay > 30) / any_value(n) AS late_share,
       max(delay) AS max_delay_days,
       max(delay) FILTER (WHERE rn = (n - 1) // 2 + 1) AS median_delay_days
FROM r
GROUP BY id, year
