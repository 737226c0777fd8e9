WITH cases AS (SELECT *, false AS refreshed FROM case_archive
               UNION ALL BY NAME SELECT *, true AS refreshed FROM {{last_updates}}),
     resolved AS {{resolved_cases}},
     fitted AS (SELECT * FROM resolved WHERE NOT refreshed)
SELECT case_id, features, resolution_hours, refreshed
FROM {{encoded_cases}} AS encoded
WHERE refreshed OR NOT EXISTS (SELECT 1 FROM case_updates WHERE case_updates.case_id = encoded.case_id)
