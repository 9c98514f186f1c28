-- Years, distinct days and rows per station and element, with coordinates.
SELECT r.id, r.element, s.latitude, s.longitude,
       CAST(year(min(r.date)) AS INTEGER) AS first_year, CAST(year(max(r.date)) AS INTEGER) AS last_year,
       count(DISTINCT r.date) AS days, count(*) AS rows
FROM readings r LEFT JOIN stations s ON s.id = r.id
WHERE r.value IS NOT NULL AND r.value <> -9999
GROUP BY r.id, r.element, s.latitude, s.longitude
