SELECT record_id, opened, latitude, longitude, category, neighborhood, count(*) OVER () AS day_total
FROM {{typed_store}} WHERE opened::DATE = DATE '2024-02-10'
