-- The rows of a table named cases that closed after they opened, with their gaps filled.
SELECT * EXCLUDE (latitude, longitude, supervisor_district, bos_2012, neighborhood, police_district, source),
       CASE WHEN NOT isnan(COLUMNS('^(latitude|longitude|supervisor_district|bos_2012)$'))
            THEN COLUMNS('^(latitude|longitude|supervisor_district|bos_2012)$') ELSE 0 END AS '\1',
       coalesce(COLUMNS('^(neighborhood|police_district|source)$'), 'Unknown') AS '\1',
       date_diff('second', opened, closed) / 3600 AS resolution_hours,
       hour(opened)::INT AS hour_of_day,
       (dayofweek(opened) + 1)::INT AS day_of_week,
       month(opened)::INT AS opened_month,
       year(opened)::INT AS opened_year
FROM cases
WHERE date_diff('second', opened, closed) > 0
