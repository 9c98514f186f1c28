-- Split label of every station-year with readings, ids as stored.
WITH fpids AS (SELECT DISTINCT id FROM readings),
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
SELECT k.id, k.year, fp.fp AS fingerprint, CAST(abs(fp.fp % 100) AS INTEGER) AS bucket,
       CASE WHEN k.year < 2019 THEN 'analysis,training' WHEN abs(fp.fp % 100) < 50 THEN 'validation'
            ELSE 'testing' END AS mode
FROM (SELECT DISTINCT id, CAST(year(date) AS INTEGER) AS year FROM readings) k JOIN fp ON fp.id = k.id
