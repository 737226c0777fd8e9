WITH cases AS {{typed_store}}, resolved AS {{resolved_cases}}, fitted AS (SELECT * FROM resolved)
SELECT case_id, features, resolution_hours FROM {{encoded_cases}}
