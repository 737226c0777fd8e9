-- The store's documents with their five times parsed.
SELECT * EXCLUDE (opened, closed, updated, data_as_of, data_loaded_at),
       try_strptime(
           regexp_extract(COLUMNS('^(opened|closed|updated)$'),
                          '^(\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AaPp][Mm]|\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3})$'),
           ['%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S.%g']) AS '\1',
       try_strptime(
           regexp_extract(COLUMNS('^(data_as_of|data_loaded_at)$'),
                          '^(\d{4}/\d\d/\d\d \d\d:\d\d:[0-5]\d [AaPp][Mm]|\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3})$'),
           ['%Y/%m/%d %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S.%g']) AS '\1'
FROM case_store
