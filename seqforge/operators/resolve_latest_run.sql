-- Newest committed, timestamp-named run per experiment root.
WITH p AS (
  SELECT path, size_bytes, modified_at, string_split(path, '/') AS parts,
         list_position(string_split(path, '/'), 'training') AS pos
  FROM run_objects
),
f AS (
  SELECT path, size_bytes, modified_at, array_to_string(parts[1:pos], '/') AS root,
         parts[pos + 1] AS name, parts[pos + 2:] AS rest_parts, array_to_string(parts[pos + 2:], '/') AS rest
  FROM p WHERE pos IS NOT NULL AND pos > 0 AND len(parts) >= pos + 2
),
runs AS (
  SELECT root, name,
         bool_or(rest = '_SUCCESS') AS committed,
         regexp_full_match(name, '\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}') AS timestamped,
         bool_or(starts_with(rest, 'analysis/transform/')) AS has_transform,
         count(*) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'training' AND rest_parts[2] = 'examples'
                          AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS training_shards,
         count(*) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'validation' AND rest_parts[2] = 'examples'
                          AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS validation_shards,
         count(*) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'testing' AND rest_parts[2] = 'examples'
                          AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS testing_shards,
         min(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'training'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS tr_lo,
         max(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'training'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS tr_hi,
         min(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'validation'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS va_lo,
         max(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'validation'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS va_hi,
         min(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'testing'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS te_lo,
         max(TRY_CAST(substr(rest_parts[3], 15, 5) AS INTEGER)) FILTER (WHERE len(rest_parts) = 3 AND rest_parts[1] = 'testing'
             AND rest_parts[2] = 'examples' AND regexp_full_match(rest_parts[3], 'part-\d{5}-of-\d{5}')) AS te_hi,
         count(*) FILTER (WHERE contains(path, '/examples/part-')) AS example_parts,
         count(*) AS files, sum(size_bytes) AS bytes, min(modified_at) AS first_modified,
         max(modified_at) AS last_modified
  FROM f GROUP BY root, name
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY root ORDER BY name DESC) AS rk
    FROM runs WHERE committed AND timestamped) t
  WHERE rk = 1
),
roots AS (SELECT DISTINCT root FROM f)
SELECT r.root, b.root || '/' || b.name AS run, strptime(b.name, '%Y-%m-%d-%H-%M-%S') AS run_time,
       b.example_parts AS shards, b.bytes
FROM roots r LEFT JOIN best b ON b.root = r.root
