-- Feed ids with no exactly equal station id, and whether tidying would match one.
SELECT r.id, count(*) AS rows, min(r.date) AS first_date, max(r.date) AS last_date,
       upper(regexp_replace(r.id, '^\s+|\s+$', '', 'g')) IN (SELECT id FROM stations) AS fixable
FROM readings r
WHERE r.id NOT IN (SELECT id FROM stations)
GROUP BY r.id
