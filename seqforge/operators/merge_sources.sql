-- One current reading per exact (id, date, element): latest delivery wins.
SELECT id, date, element, value, mflag, qflag, sflag, obs_time, loaded_at, copies
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY id, date, element) AS copies,
         row_number() OVER (PARTITION BY id, date, element
                            ORDER BY loaded_at DESC, sflag ASC NULLS LAST, value ASC NULLS FIRST,
                                     qflag ASC NULLS FIRST, mflag ASC NULLS FIRST,
                                     obs_time ASC NULLS FIRST) AS rn
  FROM readings
  WHERE value IS NOT NULL AND value <> -9999
) t
WHERE rn = 1
