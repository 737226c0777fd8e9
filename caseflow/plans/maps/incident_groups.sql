WITH RECURSIVE reports AS (
    SELECT * FROM {{located_archive}} WHERE opened IS NOT NULL AND category IS NOT NULL
), links AS MATERIALIZED (
    SELECT own.record_id AS src, other.record_id AS dst
    FROM (SELECT *, opened::DATE + unnest([-1, 0, 1]) AS near_day FROM reports) AS own
    JOIN reports AS other ON other.category = own.category AND other.opened::DATE = near_day
    WHERE abs(epoch_us(own.opened) - epoch_us(other.opened)) <= 86400000000
      AND 2 * 6371000 * asin(sqrt(least(1,
              sin(radians(own.latitude - other.latitude) / 2) ^ 2
              + cos(radians(own.latitude)) * cos(radians(other.latitude))
                * sin(radians(own.longitude - other.longitude) / 2) ^ 2))) <= 50
), reached AS (
    SELECT src AS record_id, src AS first_id FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, first_id FROM reached JOIN links ON src = record_id WHERE dst > first_id
)
SELECT record_id, min(first_id) AS incident_id, count(*) OVER (PARTITION BY min(first_id)) AS incident_size
FROM reached GROUP BY record_id
