WITH texts AS (
    SELECT record_id, column_name, text FROM case_store
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (opened, closed, updated, data_as_of, data_loaded_at))
), times AS (
    SELECT record_id, column_name, moment FROM {{typed_store}}
    UNPIVOT (moment FOR column_name IN (opened, closed, updated, data_as_of, data_loaded_at))
)
SELECT column_name, count(record_id) - count(text) AS null_values,
       count(moment) FILTER (text LIKE '%/%') AS own_layout, count(moment) FILTER (text LIKE '%T%') AS iso_layout,
       count(text) - count(moment) AS unreadable, min(moment) AS earliest, max(moment) AS latest
FROM (SELECT unnest(['opened', 'closed', 'updated', 'data_as_of', 'data_loaded_at']) AS column_name)
LEFT JOIN texts USING (column_name)
LEFT JOIN times USING (record_id, column_name)
GROUP BY column_name
