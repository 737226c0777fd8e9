SELECT DISTINCT * EXCLUDE (update_id, pull_date) FROM case_updates WHERE case_id IS NOT NULL
