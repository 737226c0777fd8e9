-- The archived cases whose position is on the globe.
SELECT * FROM case_archive
WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND NOT (latitude = 0 AND longitude = 0)
