-- Every reading with the first check it fails.
SELECT r.*,
       CASE WHEN NOT regexp_full_match(r.id, '[A-Z]{2}[A-Z0-9][0-9]{8}') THEN 'bad_id'
            WHEN r.element NOT IN (SELECT element FROM element_codes) THEN 'unknown_element'
            WHEN r.value IS NULL OR r.value = -9999 THEN 'missing_value'
            WHEN r.id NOT IN (SELECT id FROM stations) THEN 'unknown_station'
       END AS problem
FROM readings r
