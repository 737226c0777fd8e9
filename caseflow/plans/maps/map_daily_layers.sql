SELECT opened::DATE AS case_date, count(*) AS opened_cases, count(*) FILTER (is_point) AS n_points,
       min(latitude) FILTER (is_point) AS min_latitude, max(latitude) FILTER (is_point) AS max_latitude,
       min(longitude) FILTER (is_point) AS min_longitude, max(longitude) FILTER (is_point) AS max_longitude
FROM (SELECT *, closed IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                AND category IS NOT NULL AND neighborhood IS NOT NULL AS is_point
      FROM {{typed_store}})
WHERE opened IS NOT NULL GROUP BY ALL
