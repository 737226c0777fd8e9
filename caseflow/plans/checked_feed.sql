-- Every feed line, typed, with the first reason to reject it.
SELECT *,
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN id_text IS NULL THEN 'missing_id'
            WHEN case_id IS NULL THEN 'bad_id'
            WHEN updated IS NULL THEN 'bad_updated'
            WHEN updated < pull_date - 2 THEN 'stale' END AS reason
FROM {{typed_feed}}
