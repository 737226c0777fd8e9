WITH lines AS (
    SELECT * FROM {{checked_feed}}
    LEFT JOIN (SELECT line_id, list((field_name, value::VARCHAR) ORDER BY field_name) AS unknown
               FROM {{unknown_values}} GROUP BY line_id) USING (line_id)
), versions AS (
    SELECT * FROM lines WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, point.latitude AS point_latitude, point.longitude AS point_longitude FROM {{typed_store}}
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY record_id) = 1
), documents AS (
    SELECT line_id, case_id, updated, record_id AS stored_id,
           (opened, closed, updated, status, status_notes, responsible_agency, category, request_type, request_details,
            address, supervisor_district, neighborhood, police_district, latitude, longitude, source, bos_2012, street,
            analysis_neighborhood, point_latitude, point_longitude, point_geom, data_as_of, data_loaded_at, media_url,
            unknown) AS whole
    FROM versions
)
SELECT line_id, case_id,
       CASE WHEN row_number() OVER in_turn = 1 THEN 'inserted'
            WHEN lag(whole) OVER in_turn IS NOT DISTINCT FROM whole THEN 'unchanged' ELSE 'modified' END AS outcome,
       coalesce(first(stored_id) OVER in_turn, left(sha256(case_id::VARCHAR), 24)) AS record_id
FROM documents
WINDOW in_turn AS (PARTITION BY case_id ORDER BY line_id IS NOT NULL, updated, line_id)
QUALIFY line_id IS NOT NULL
UNION ALL
SELECT line_id, case_id, 'rejected', NULL FROM lines WHERE reason IS NOT NULL
