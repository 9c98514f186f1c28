-- Rows, stations and missing values per element and flags as stored.
SELECT element, qflag, mflag, count(*) AS rows, count(DISTINCT id) AS stations,
       count(*) FILTER (WHERE value IS NULL OR value = -9999) AS missing
FROM readings
GROUP BY element, qflag, mflag
