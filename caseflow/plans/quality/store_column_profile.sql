WITH cells AS (
    SELECT *, 1 AS cell FROM (SELECT COLUMNS(* EXCLUDE (point))::VARCHAR FROM case_store)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE case_store) WHERE column_name <> 'point'
)
SELECT column_name, count(cell) - count(text) AS null_values,
       count(*) FILTER (CASE WHEN is_text THEN trim(text, ' ') = '' ELSE text LIKE '%nan' END) AS blank_values,
       count(DISTINCT CASE WHEN NOT is_text AND text = '-0.0' THEN '0.0' ELSE text END) AS distinct_values,
       (max(length(text)) FILTER (is_text))::INT AS max_length
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
