WITH cases AS {{typed_store}}, fitted AS {{resolved_cases}}
SELECT * FROM {{fitted_indexes}}
