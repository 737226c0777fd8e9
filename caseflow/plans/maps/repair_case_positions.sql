WITH cases AS (
    SELECT *,
           (latitude BETWEEN 37.5 AND 38 AND longitude BETWEEN -122.7 AND -122.2) IS TRUE AS in_city,
           (longitude BETWEEN 37.5 AND 38 AND latitude BETWEEN -122.7 AND -122.2) IS TRUE AS is_swapped
    FROM case_archive
), usual AS (
    SELECT address, latitude, longitude FROM cases
    WHERE in_city AND address NOT IN ('', 'No address given')
    GROUP BY address, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT record_id,
       CASE WHEN is_swapped THEN 'swapped' WHEN usual.latitude IS NOT NULL THEN 'address' END AS repair,
       CASE WHEN is_swapped THEN cases.longitude ELSE usual.latitude END AS latitude,
       CASE WHEN is_swapped THEN cases.latitude ELSE usual.longitude END AS longitude
FROM cases LEFT JOIN usual USING (address)
WHERE NOT in_city
