-- Station ids owning at least 0.75% of all feed rows.
WITH c AS (SELECT id, count(*) AS n FROM readings GROUP BY id),
t AS (SELECT sum(n) AS total FROM c)
SELECT id, n AS est_rows, n / total AS share FROM c, t WHERE n >= total * 0.0075
