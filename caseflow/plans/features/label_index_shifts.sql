WITH old AS (
    WITH cases AS (SELECT * FROM case_archive), fitted AS {{resolved_cases}} SELECT * FROM {{fitted_indexes}}
), new AS (
    WITH cases AS {{upserted_archive}}, fitted AS {{resolved_cases}} SELECT * FROM {{fitted_indexes}}
)
SELECT column_name, label, old.label_index AS old_index, new.label_index AS new_index,
       coalesce(new.n_rows, 0) AS n_rows
FROM old FULL JOIN new USING (column_name, label)
WHERE old_index IS DISTINCT FROM new_index
