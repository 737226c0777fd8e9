-- The archive after all updates, with each row's origin.
SELECT * EXCLUDE (record_id), 'kept' AS origin
FROM case_archive ANTI JOIN case_updates USING (case_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, pull_date),
       CASE WHEN case_id IN (SELECT case_id FROM case_archive) THEN 'replaced' ELSE 'inserted' END AS origin
FROM {{last_updates}}
