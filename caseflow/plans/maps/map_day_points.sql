SELECT record_id, opened, closed, latitude, longitude, category, neighborhood
FROM {{typed_store}}
WHERE opened::DATE = DATE '2025-02-10' AND closed IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND category IS NOT NULL AND neighborhood IS NOT NULL
