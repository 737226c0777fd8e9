-- Every feed line with the store's columns, typed. All of them are null unless the line is an object.
WITH named AS (
    SELECT *,
           doc ->> 'service_request_id' AS id_text,
           doc ->> 'requested_datetime' AS opened,
           doc ->> 'closed_date' AS closed,
           doc ->> 'updated_datetime' AS updated,
           doc ->> 'status_description' AS status,
           doc ->> 'status_notes' AS status_notes,
           doc ->> 'agency_responsible' AS responsible_agency,
           doc ->> 'service_name' AS category,
           doc ->> 'service_subtype' AS request_type,
           doc ->> 'service_details' AS request_details,
           doc ->> 'address' AS address,
           doc -> 'supervisor_district' AS json_supervisor_district,
           doc ->> 'neighborhoods_boundaries' AS neighborhood,
           doc ->> 'police_district' AS police_district,
           doc -> 'lat' AS json_latitude,
           doc -> 'long' AS json_longitude,
           doc ->> 'source' AS source,
           doc -> 'BOS_2012' AS json_bos_2012,
           doc ->> 'street' AS street,
           doc ->> 'analysis_neighborhood' AS analysis_neighborhood,
           doc -> '$.point.latitude' AS json_point_latitude,
           doc -> '$.point.longitude' AS json_point_longitude,
           doc ->> 'point_geom' AS point_geom,
           doc ->> 'data_as_of' AS data_as_of,
           doc ->> 'data_loaded_at' AS data_loaded_at,
           doc ->> 'media_url' AS media_url
    FROM {{feed_objects}}
), with_numbers AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'json%'),
           try_cast(regexp_extract(id_text, '^\d{1,18}$') AS BIGINT) AS case_id,
           CASE WHEN json_type(COLUMNS('^json_(.*)')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     OR regexp_full_match(json_extract_string(COLUMNS('^json_(.*)'), '$'), '-?\d+(\.\d+)?')
                THEN json_extract_string(COLUMNS('^json_(.*)'), '$')::DOUBLE END AS '\1'
    FROM named
)
SELECT * EXCLUDE (opened, closed, updated, data_as_of, data_loaded_at),
       try_strptime(
           regexp_extract(COLUMNS('^(opened|closed|updated)$'),
                          '^(\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AaPp][Mm]|\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3})$'),
           ['%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S.%g']) AS '\1',
       try_strptime(
           regexp_extract(COLUMNS('^(data_as_of|data_loaded_at)$'),
                          '^(\d{4}/\d\d/\d\d \d\d:\d\d:[0-5]\d [AaPp][Mm]|\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3})$'),
           ['%Y/%m/%d %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S.%g']) AS '\1'
FROM with_numbers
