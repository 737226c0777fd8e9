SELECT record_id, case_id, closed, updated, status, greatest(count(case_id) OVER (PARTITION BY case_id), 1) AS copies
FROM {{typed_store}}
QUALIFY case_id IS NULL OR row_number() OVER (PARTITION BY case_id ORDER BY updated DESC NULLS LAST, record_id DESC) = 1
