WITH versions AS (
    SELECT * FROM (SELECT * FROM case_archive UNION ALL BY NAME SELECT * FROM case_updates)
    WHERE case_id IS NOT NULL AND updated IS NOT NULL AND responsible_agency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, updated ORDER BY update_id DESC NULLS LAST, record_id DESC) = 1
), steps AS (
    SELECT lag(responsible_agency) OVER in_time AS from_agency, responsible_agency AS to_agency, updated
    FROM versions WINDOW in_time AS (PARTITION BY case_id ORDER BY updated)
    QUALIFY row_number() OVER in_time > 1
)
SELECT from_agency, to_agency, count(*) AS handoffs, max(updated) AS last_handoff,
       count(*) / sum(count(*)) OVER (PARTITION BY from_agency) AS share
FROM steps WHERE from_agency IS DISTINCT FROM to_agency GROUP BY from_agency, to_agency
