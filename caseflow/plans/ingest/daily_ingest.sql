WITH winners AS (
    SELECT * FROM {{typed_feed}}
    WHERE case_id IS NOT NULL AND updated >= pull_date - 2
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated DESC, line_id DESC) = 1
), documents AS (
    SELECT *, 'kept' AS origin FROM {{typed_store}} ANTI JOIN winners USING (case_id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN case_id IN (SELECT case_id FROM case_store) THEN 'replaced' ELSE 'inserted' END AS origin
    FROM winners
)
SELECT case_id, opened, closed, updated, status, status_notes, responsible_agency, category, request_type,
       request_details, address, supervisor_district, neighborhood, police_district, latitude, longitude,
       source, bos_2012, origin
FROM documents
