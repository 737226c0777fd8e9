WITH variables AS {{variables}}, pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, all_values[a.place] AS x, all_values[b.place] AS y
    FROM variables AS a JOIN variables AS b ON a.place < b.place
    LEFT JOIN (SELECT list_append(features, label) AS all_values FROM {{labelled_rows}}) ON true
)
SELECT variable_a, variable_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY variable_a, variable_b
