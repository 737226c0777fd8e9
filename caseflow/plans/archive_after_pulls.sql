-- The whole archive as it stands after each pull.
WITH pulls AS (SELECT DISTINCT pull_date FROM case_updates)
SELECT pulls.pull_date, stored.* EXCLUDE (record_id)
FROM pulls, case_archive AS stored
WHERE NOT EXISTS (SELECT 1 FROM case_updates AS u WHERE u.case_id = stored.case_id AND u.pull_date <= pulls.pull_date)
UNION ALL BY NAME
SELECT pulls.pull_date, u.* EXCLUDE (update_id, pull_date)
FROM pulls JOIN case_updates AS u ON u.pull_date <= pulls.pull_date
WHERE case_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pulls.pull_date, case_id
                           ORDER BY u.pull_date DESC, updated DESC NULLS LAST, update_id DESC) = 1
