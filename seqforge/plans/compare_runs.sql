-- Examples as known on two days, compared day by day.
WITH moments AS (SELECT 'old' AS run, TIMESTAMPTZ '2018-09-01 00:00:00+00' AS t
              UNION ALL SELECT 'new', TIMESTAMPTZ '2021-05-01 00:00:00+00'),
base AS (
  SELECT a.run, r.id, r.date, r.value, r.qflag
  FROM readings r JOIN moments a ON r.loaded_at <= a.t
  WHERE r.element = 'TMAX' AND r.value IS NOT NULL AND r.value <> -9999
  QUALIFY row_number() OVER (PARTITION BY a.run, r.id, r.date
                             ORDER BY r.loaded_at DESC, r.sflag ASC NULLS LAST, r.value ASC, r.qflag ASC NULLS FIRST) = 1
),
win AS (
  SELECT a.run, c.id, c.date, c.value, c.qflag
  FROM corrections c JOIN moments a ON c.corrected_at <= a.t
  WHERE c.element = 'TMAX'
  QUALIFY row_number() OVER (PARTITION BY a.run, c.id, c.date
                             ORDER BY c.corrected_at DESC, (c.value IS NULL) DESC, c.value DESC, c.qflag ASC NULLS FIRST) = 1
),
known AS (
  SELECT b.* FROM base b ANTI JOIN win w ON w.run = b.run AND w.id = b.id AND w.date = b.date
  UNION ALL SELECT * FROM win WHERE value IS NOT NULL
),
sel AS (
  SELECT run, id, date, value FROM known
  WHERE qflag IS NULL AND value <> -9999 AND year(date) BETWEEN 2010 AND 2019 AND month(date) BETWEEN 6 AND 8
    AND id IN (SELECT id FROM stations)
),
days AS (
  SELECT coalesce(o.id, n.id) AS id, CAST(year(coalesce(o.date, n.date)) AS INTEGER) AS year, o.value AS old, n.value AS new
  FROM (SELECT * FROM sel WHERE run = 'old') o FULL JOIN (SELECT * FROM sel WHERE run = 'new') n
    ON o.id = n.id AND o.date = n.date
),
counted AS (
  SELECT id, year, count(old) AS olds, count(new) AS news,
         count(*) FILTER (old IS NULL) AS days_added, count(*) FILTER (new IS NULL) AS days_removed,
         count(*) FILTER (old <> new) AS days_changed
  FROM days GROUP BY id, year
),
fpids AS (SELECT DISTINCT id FROM counted),
fpc AS (SELECT CAST('18446744073709551616' AS UHUGEINT) AS m64, CAST('11160318154034397263' AS UHUGEINT) AS k),
fpw AS (
  SELECT id, m64,
         (list_reduce([CAST(ascii(substr(id, i, 1)) AS UHUGEINT) << CAST((i - 1) * 8 AS UHUGEINT) for i in range(1, 9)],
                      lambda x, y: x | y) + k) % m64 AS a,
         list_reduce([CAST(ascii(substr(id, length(id) - 8 + i, 1)) AS UHUGEINT) << CAST((i - 1) * 8 AS UHUGEINT) for i in range(1, 9)],
                     lambda x, y: x | y) AS b,
         (k + 2 * CAST(length(id) AS UHUGEINT)) % m64 AS mul
  FROM fpids, fpc
),
fpr AS (
  SELECT id, m64, mul,
         ((((b >> CAST(37 AS UHUGEINT)) | (b << CAST(27 AS UHUGEINT))) % m64) * mul + a) % m64 AS c,
         (((((a >> CAST(25 AS UHUGEINT)) | (a << CAST(39 AS UHUGEINT))) % m64) + b) % m64 * mul) % m64 AS d
  FROM fpw
),
fp1 AS (SELECT id, m64, mul, d, (xor(c, d) * mul) % m64 AS x FROM fpr),
fp2 AS (SELECT id, m64, mul, (xor(d, xor(x, x >> CAST(47 AS UHUGEINT))) * mul) % m64 AS y FROM fp1),
fp3 AS (SELECT id, m64, (xor(y, y >> CAST(47 AS UHUGEINT)) * mul) % m64 AS u FROM fp2),
fp AS (
  SELECT id, CAST(CASE WHEN u >= CAST('9223372036854775808' AS UHUGEINT) THEN CAST(u AS HUGEINT) - CAST(m64 AS HUGEINT)
                       ELSE CAST(u AS HUGEINT) END AS BIGINT) AS fp
  FROM fp3
)
SELECT c.id, c.year,
       CASE WHEN c.year < 2019 THEN 'analysis,training' WHEN abs(fp.fp % 100) < 50 THEN 'validation' ELSE 'testing' END AS mode,
       CASE WHEN olds = 0 THEN 'added' WHEN news = 0 THEN 'removed'
            WHEN days_added + days_removed + days_changed > 0 THEN 'changed' ELSE 'same' END AS change,
       days_added, days_removed, days_changed
FROM counted c JOIN fp ON fp.id = c.id
