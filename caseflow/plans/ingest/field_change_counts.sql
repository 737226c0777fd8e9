WITH stored AS (
    SELECT * FROM case_archive QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY record_id) = 1
), pairs AS (
    SELECT to_json(stored) AS old_fields, to_json(winner) AS new_fields
    FROM stored JOIN {{last_updates}} AS winner ON stored.case_id = winner.case_id
), fields AS (
    SELECT column_name AS field_name FROM (DESCRIBE case_archive) WHERE column_name NOT IN ('record_id', 'case_id')
), compared AS (
    SELECT field_name, old_fields,
           nullif(regexp_replace(json_extract(old_fields, field_name), '^-0\.0$', '0.0'), 'null') AS old,
           nullif(regexp_replace(json_extract(new_fields, field_name), '^-0\.0$', '0.0'), 'null') AS new
    FROM fields LEFT JOIN pairs ON true
)
SELECT field_name,
       count(old_fields) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
       count(new) FILTER (old IS NULL) AS filled,
       count(old) FILTER (new IS NULL) AS wiped,
       count(*) FILTER (old <> new) AS changed
FROM compared GROUP BY field_name
