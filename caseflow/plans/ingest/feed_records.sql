SELECT line_id, pull_date,
       case_id, opened, closed, updated, status, status_notes, responsible_agency, category, request_type,
       request_details, address, supervisor_district, neighborhood, police_district, latitude, longitude,
       source, bos_2012, street, analysis_neighborhood, point_latitude, point_longitude, point_geom, data_as_of,
       data_loaded_at, media_url,
       list_sort(list_distinct(list_filter(json_keys(doc), lambda name: NOT list_contains(known, name)))) AS extra_keys
FROM (SELECT *, {{known_keys}} AS known FROM {{typed_feed}})
WHERE doc IS NOT NULL
