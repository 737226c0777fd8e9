WITH located AS {{located_archive}}, offers AS (
    SELECT own.record_id, donor.neighborhood, donor.record_id AS donor_id,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(own.latitude - donor.latitude) / 2) ^ 2
               + cos(radians(own.latitude)) * cos(radians(donor.latitude))
                 * sin(radians(own.longitude - donor.longitude) / 2) ^ 2))))::INT AS distance_m
    FROM located AS own JOIN located AS donor ON donor.latitude BETWEEN own.latitude - 0.003 AND own.latitude + 0.003
    WHERE own.neighborhood IS NULL AND donor.neighborhood IS NOT NULL
), best AS (
    SELECT * FROM offers WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_m, donor_id) = 1
)
SELECT record_id, best.neighborhood, donor_id, distance_m
FROM located LEFT JOIN best USING (record_id) WHERE located.neighborhood IS NULL
