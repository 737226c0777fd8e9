WITH moves AS (
    SELECT opened, closed, 'before' AS kind FROM case_archive
    UNION ALL SELECT opened, closed, 'removed' FROM case_archive SEMI JOIN case_updates USING (case_id)
    UNION ALL SELECT opened, closed, 'added' FROM {{last_updates}}
    UNION ALL SELECT opened, closed, 'after' FROM {{upserted_archive}}
)
SELECT year(opened)::INT AS opened_year,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'after') AS rows_after,
       count(*) FILTER (kind = 'after' AND closed IS NULL) AS open_after
FROM moves GROUP BY ALL
