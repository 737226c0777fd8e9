WITH stored AS (
    SELECT case_id, arg_min(fields, record_id) AS stored_fields
    FROM (SELECT record_id, case_id, row(*COLUMNS(* EXCLUDE (record_id))) AS fields FROM case_archive)
    GROUP BY case_id
), compared AS (
    SELECT *, coalesce(lag(fields) OVER (PARTITION BY case_id ORDER BY updated NULLS FIRST, update_id),
                       stored_fields) AS before
    FROM (SELECT update_id, pull_date, case_id, updated, row(*COLUMNS(* EXCLUDE (update_id, pull_date))) AS fields
          FROM case_updates)
    LEFT JOIN stored USING (case_id)
)
SELECT update_id, case_id,
       CASE WHEN case_id IS NULL THEN 'rejected'
            WHEN before IS NULL THEN 'inserted'
            WHEN before IS NOT DISTINCT FROM fields THEN 'unchanged'
            ELSE 'modified' END AS outcome
FROM compared
