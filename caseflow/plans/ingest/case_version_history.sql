WITH versions AS (
    SELECT *, (status, responsible_agency, category) AS tracked
    FROM (SELECT * FROM case_archive UNION ALL BY NAME SELECT * FROM case_updates)
    WHERE case_id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, updated ORDER BY update_id DESC NULLS LAST, record_id DESC) = 1
), starts AS (
    SELECT * FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY case_id ORDER BY updated)
)
SELECT case_id, (row_number() OVER in_time)::INT AS period_no, status, responsible_agency, category,
       updated AS valid_from, lead(updated) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY case_id ORDER BY updated)
