-- The update that wins for each case.
SELECT * FROM case_updates
WHERE case_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated DESC NULLS LAST, update_id DESC) = 1
