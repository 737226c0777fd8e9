SELECT case_id,
       features[1] AS latitude,
       features[2] AS longitude,
       features[3] AS supervisor_district,
       features[4] AS bos_2012,
       features[5] AS hour_of_day,
       features[6] AS day_of_week,
       features[7] AS opened_month,
       features[8] AS opened_year,
       features[9] AS responsible_agency_idx,
       features[10] AS category_idx,
       features[11] AS request_type_idx,
       features[12] AS neighborhood_idx,
       features[13] AS police_district_idx,
       features[14] AS source_idx,
       resolution_hours
FROM feature_rows
