WITH cases AS (
    SELECT year(typed.opened)::INT AS opened_year,
           raw.closed IS NULL AND typed.opened IS NOT NULL AS is_open,
           date_diff('second', typed.opened, typed.closed) AS seconds
    FROM {{typed_store}} AS typed JOIN case_store AS raw USING (record_id)
)
SELECT opened_year,
       count(*) AS n_documents,
       count(*) FILTER (seconds IS NULL AND NOT is_open) AS bad_times,
       count(*) FILTER (is_open) AS still_open,
       count(*) FILTER (seconds <= 0) AS no_duration,
       count(*) FILTER (seconds > 0) AS kept_rows,
       count(*) FILTER (seconds > 8760 * 3600) AS clipped_rows
FROM cases GROUP BY opened_year
