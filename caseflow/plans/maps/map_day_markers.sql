SELECT record_id, latitude, longitude,
       '<b>' || category || '</b><br>' || neighborhood || '<br>Opened ' || opened || '<br>Closed ' || closed AS popup
FROM (SELECT record_id, latitude, longitude, opened, closed,
             COLUMNS('^(category|neighborhood)$')
                 .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS '\1'
      FROM {{typed_store}})
WHERE opened::DATE = DATE '2025-02-10' AND popup IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
