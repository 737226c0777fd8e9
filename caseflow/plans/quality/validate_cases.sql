WITH checked AS (
    SELECT record_id, case_id,
           case_id IS NULL AS missing_id,
           count(case_id) OVER (PARTITION BY case_id) > 1 AS repeated_id,
           opened IS NULL AS missing_opened,
           closed <= opened AS no_duration,
           neighborhood IS NULL AS missing_neighborhood,
           record_id NOT IN (SELECT record_id FROM {{located_archive}}) AS bad_point
    FROM case_archive
)
SELECT record_id, problem, case_id
FROM checked UNPIVOT (fails FOR problem IN (COLUMNS(* EXCLUDE (record_id, case_id))))
WHERE fails
