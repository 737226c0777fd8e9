SELECT record_id, case_id, opened, closed, updated, status, status_notes, responsible_agency, category, request_type,
       request_details, address, supervisor_district, neighborhood, police_district, latitude, longitude,
       source, bos_2012, street, analysis_neighborhood, point, point_geom, data_as_of, data_loaded_at, media_url
FROM case_store
