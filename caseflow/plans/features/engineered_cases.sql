WITH cases AS {{typed_store}}
SELECT case_id, responsible_agency, category, request_type, coalesce(request_details, 'Unknown') AS request_details,
       coalesce(street, 'Unknown') AS street, supervisor_district, neighborhood,
       coalesce(analysis_neighborhood, 'Unknown') AS analysis_neighborhood, police_district, latitude, longitude,
       source, bos_2012, resolution_hours, hour_of_day, day_of_week, opened_month, opened_year
FROM {{resolved_cases}}
