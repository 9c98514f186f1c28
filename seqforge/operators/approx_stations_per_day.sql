-- Distinct stations (exact) and rows per reading date.
SELECT date, count(DISTINCT id) AS stations, count(*) AS rows FROM readings GROUP BY date
