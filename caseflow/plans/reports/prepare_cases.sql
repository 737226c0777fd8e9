SELECT record_id, case_id, opened, closed, updated, status, status_notes, responsible_agency, category, request_type,
       request_details, address, supervisor_district, neighborhood, police_district, latitude, longitude,
       source, bos_2012, data_as_of, data_loaded_at,
       (texts - list_count([opened, closed, updated, data_as_of, data_loaded_at]))::INT AS unparsed_times
FROM {{typed_store}}
JOIN (SELECT record_id, list_count([opened, closed, updated, data_as_of, data_loaded_at]) AS texts FROM case_store)
     USING (record_id)
WHERE neighborhood IS NOT NULL
