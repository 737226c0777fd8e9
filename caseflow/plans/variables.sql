-- The features and the label, by their place from 1.
SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS place
FROM (SELECT ['latitude', 'longitude', 'supervisor_district', 'bos_2012', 'hour_of_day', 'day_of_week',
              'opened_month', 'opened_year', 'responsible_agency_idx', 'category_idx', 'request_type_idx',
              'neighborhood_idx', 'police_district_idx', 'source_idx', 'label'] AS names)
