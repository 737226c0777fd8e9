-- The rows of a table named resolved with their features, by the label indexes of a table named fitted.
WITH indexes AS {{fitted_indexes}}
SELECT *,
       [latitude, longitude, supervisor_district, bos_2012, hour_of_day, day_of_week, opened_month, opened_year,
        coalesce((SELECT label_index FROM indexes
                  WHERE column_name = 'responsible_agency' AND label = responsible_agency),
                 (SELECT count(*) FROM indexes WHERE column_name = 'responsible_agency')),
        coalesce((SELECT label_index FROM indexes WHERE column_name = 'category' AND label = category),
                 (SELECT count(*) FROM indexes WHERE column_name = 'category')),
        coalesce((SELECT label_index FROM indexes WHERE column_name = 'request_type' AND label = request_type),
                 (SELECT count(*) FROM indexes WHERE column_name = 'request_type')),
        coalesce((SELECT label_index FROM indexes WHERE column_name = 'neighborhood' AND label = neighborhood),
                 (SELECT count(*) FROM indexes WHERE column_name = 'neighborhood')),
        coalesce((SELECT label_index FROM indexes WHERE column_name = 'police_district' AND label = police_district),
                 (SELECT count(*) FROM indexes WHERE column_name = 'police_district')),
        coalesce((SELECT label_index FROM indexes WHERE column_name = 'source' AND label = source),
                 (SELECT count(*) FROM indexes WHERE column_name = 'source'))]::DOUBLE[] AS features
FROM resolved
