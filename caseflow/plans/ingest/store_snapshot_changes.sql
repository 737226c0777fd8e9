WITH new AS (
    SELECT *, coalesce(inherited_id, left(sha256(case_id::VARCHAR), 24)) AS record_id,
           line_id IN (SELECT line_id FROM {{unknown_values}}) AS has_unknown
    FROM {{checked_feed}}
    LEFT JOIN (SELECT case_id, min(record_id) AS inherited_id FROM case_store GROUP BY case_id) USING (case_id)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY updated DESC, line_id DESC) = 1
), old AS (
    SELECT * FROM {{typed_store}} SEMI JOIN new USING (case_id)
), compared AS (
    SELECT record_id,
           coalesce(new.case_id, old.case_id) AS case_id,
           CASE WHEN old.case_id IS NULL THEN 'added' WHEN new.case_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           [CASE WHEN old.opened IS DISTINCT FROM new.opened THEN 'opened' END,
            CASE WHEN old.closed IS DISTINCT FROM new.closed THEN 'closed' END,
            CASE WHEN old.updated IS DISTINCT FROM new.updated THEN 'updated' END,
            CASE WHEN old.status IS DISTINCT FROM new.status THEN 'status' END,
            CASE WHEN old.status_notes IS DISTINCT FROM new.status_notes THEN 'status_notes' END,
            CASE WHEN old.responsible_agency IS DISTINCT FROM new.responsible_agency THEN 'responsible_agency' END,
            CASE WHEN old.category IS DISTINCT FROM new.category THEN 'category' END,
            CASE WHEN old.request_type IS DISTINCT FROM new.request_type THEN 'request_type' END,
            CASE WHEN old.request_details IS DISTINCT FROM new.request_details THEN 'request_details' END,
            CASE WHEN old.address IS DISTINCT FROM new.address THEN 'address' END,
            CASE WHEN old.supervisor_district IS DISTINCT FROM new.supervisor_district THEN 'supervisor_district' END,
            CASE WHEN old.neighborhood IS DISTINCT FROM new.neighborhood THEN 'neighborhood' END,
            CASE WHEN old.police_district IS DISTINCT FROM new.police_district THEN 'police_district' END,
            CASE WHEN old.latitude IS DISTINCT FROM new.latitude THEN 'latitude' END,
            CASE WHEN old.longitude IS DISTINCT FROM new.longitude THEN 'longitude' END,
            CASE WHEN old.source IS DISTINCT FROM new.source THEN 'source' END,
            CASE WHEN old.bos_2012 IS DISTINCT FROM new.bos_2012 THEN 'bos_2012' END,
            CASE WHEN old.street IS DISTINCT FROM new.street THEN 'street' END,
            CASE WHEN old.analysis_neighborhood IS DISTINCT FROM new.analysis_neighborhood
                 THEN 'analysis_neighborhood' END,
            CASE WHEN old.point.latitude IS DISTINCT FROM new.point_latitude
                      OR old.point.longitude IS DISTINCT FROM new.point_longitude THEN 'point' END,
            CASE WHEN old.point_geom IS DISTINCT FROM new.point_geom THEN 'point_geom' END,
            CASE WHEN old.data_as_of IS DISTINCT FROM new.data_as_of THEN 'data_as_of' END,
            CASE WHEN old.data_loaded_at IS DISTINCT FROM new.data_loaded_at THEN 'data_loaded_at' END,
            CASE WHEN old.media_url IS DISTINCT FROM new.media_url THEN 'media_url' END,
            CASE WHEN new.has_unknown THEN 'extra_fields' END] AS differing
    FROM old FULL JOIN new USING (record_id)
)
SELECT record_id, case_id, change,
       list_filter(differing, lambda name: name IS NOT NULL AND change = 'changed') AS fields
FROM compared
WHERE change <> 'changed' OR list_count(differing) > 0
