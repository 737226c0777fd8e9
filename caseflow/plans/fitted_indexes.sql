-- The label indexes of a table named fitted.
SELECT column_name, label, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::INT AS label_index
FROM fitted
UNPIVOT (label FOR column_name IN (responsible_agency, category, request_type, neighborhood, police_district, source))
GROUP BY column_name, label
