WITH labels AS (
    SELECT year(opened)::INT AS opened_year, closed > opened AS is_resolved, column_name, label
    FROM (SELECT opened, closed, responsible_agency, category, request_type,
                 coalesce(COLUMNS('^(neighborhood|police_district|source)$'), 'Unknown') AS '\1'
          FROM case_archive)
    UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS(* EXCLUDE (opened, closed))))
), known AS (
    SELECT DISTINCT column_name, label, true AS is_known FROM labels WHERE opened_year <= 2021 AND is_resolved
)
SELECT opened_year, column_name, count(*) AS n_rows, count(label) FILTER (is_known IS NULL) AS unseen_rows,
       count(DISTINCT label) FILTER (is_known IS NULL) AS unseen_labels
FROM labels LEFT JOIN known USING (column_name, label)
WHERE opened_year >= 2022 GROUP BY opened_year, column_name
