WITH cases AS (SELECT * FROM {{typed_store}} ORDER BY md5(record_id) LIMIT 10000),
     resolved AS {{resolved_cases}},
     fitted AS (SELECT * FROM resolved)
SELECT case_id, features, resolution_hours FROM {{encoded_cases}}
