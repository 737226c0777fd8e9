WITH predicted AS (
    SELECT *, coalesce(avg(label) FILTER (split_name = 'train') OVER (PARTITION BY features[10]),
                       avg(label) FILTER (split_name = 'train') OVER ()) - label AS miss
    FROM {{labelled_rows}}
)
SELECT split_name, count(*) AS n_rows, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(label) < max(label) THEN 1 - avg(miss ^ 2) / var_pop(label) END AS r2
FROM predicted WHERE miss IS NOT NULL GROUP BY split_name
