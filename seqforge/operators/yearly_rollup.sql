-- Reading counts at station-year, station, country and overall level.
SELECT CASE GROUPING(country, id, year) WHEN 0 THEN 'station_year' WHEN 1 THEN 'station'
                                        WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, id, year, count(*) AS rows,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> -9999) AS usable,
       count(DISTINCT id) AS stations
FROM (SELECT substr(id, 1, 2) AS country, id, CAST(year(date) AS INTEGER) AS year, value FROM readings) t
GROUP BY ROLLUP (country, id, year)
