WITH stored AS (
    SELECT case_id, arg_min(fields, record_id) AS stored_fields
    FROM (SELECT record_id, case_id, row(*COLUMNS(* EXCLUDE (record_id))) AS fields FROM case_archive)
    GROUP BY case_id
), compared AS (
    SELECT *, coalesce(lag(fields) OVER (PARTITION BY case_id ORDER BY pull_date, updated NULLS FIRST, update_id),
                       stored_fields) AS before
    FROM (SELECT update_id, pull_date, case_id, updated, row(*COLUMNS(* EXCLUDE (update_id, pull_date))) AS fields
          FROM case_updates)
    LEFT JOIN stored USING (case_id)
), counts AS (
    SELECT pull_date, count(*) - count(case_id) AS rejected,
           count(case_id) FILTER (before IS NULL) AS inserted,
           count(case_id) FILTER (before IS NOT NULL) AS matched,
           count(case_id) FILTER (before IS NOT NULL AND before IS DISTINCT FROM fields) AS modified
    FROM compared GROUP BY pull_date
), sizes AS (
    SELECT pull_date, count(*) AS n_rows, count(*) - count(closed) AS n_open
    FROM {{archive_after_pulls}} GROUP BY pull_date
)
SELECT counts.*, coalesce(n_rows, 0) AS rows_after, coalesce(n_open, 0) AS open_after
FROM counts LEFT JOIN sizes USING (pull_date)
