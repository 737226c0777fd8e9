WITH cases AS (SELECT * FROM case_archive),
     resolved AS {{resolved_cases}},
     fitted AS (SELECT * FROM resolved WHERE opened_year <= 2021)
SELECT record_id, case_id, features, resolution_hours FROM {{encoded_cases}}
