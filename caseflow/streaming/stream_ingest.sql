WITH stored AS {{typed_store}}, latest AS (
    SELECT * FROM {{typed_feed}}
    WHERE case_id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated DESC, line_id DESC) = 1
), winners AS (
    SELECT * FROM latest ANTI JOIN stored ON stored.case_id = latest.case_id AND stored.updated > latest.updated
)
SELECT case_id, opened, closed, updated, status, status_notes, responsible_agency, category, request_type,
       request_details, address, supervisor_district, neighborhood, police_district, latitude, longitude,
       source, bos_2012, line_id
FROM (SELECT * FROM stored ANTI JOIN winners USING (case_id) UNION ALL BY NAME SELECT * FROM winners)
