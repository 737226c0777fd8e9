SELECT case_id, opened_year::INT AS opened_year, split_name, label,
       count(*) OVER (PARTITION BY split_name) AS split_rows
FROM {{labelled_rows}}
