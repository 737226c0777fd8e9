WITH labelled AS {{labelled_rows}}, counted AS (
    SELECT variable, later, list_append(features, label)[place] AS x,
           count(*) FILTER (split_name = 'train') AS n_train, count(*) FILTER (split_name = later) AS n_later
    FROM labelled, {{variables}}, (SELECT unnest(['validation', 'test']) AS later)
    GROUP BY ALL
), shares AS (
    SELECT *, sum(n_train) OVER up_to / sum(n_train) OVER whole
              - sum(n_later) OVER up_to / sum(n_later) OVER whole AS gap
    FROM counted WINDOW whole AS (PARTITION BY variable, later), up_to AS (PARTITION BY variable, later ORDER BY x)
)
SELECT variable, later AS split_name, sum(x * n_train) / sum(n_train) AS train_mean,
       sum(x * n_later) / sum(n_later) AS split_mean, max(abs(gap)) AS ks_distance
FROM shares GROUP BY variable, later
HAVING sum(n_train) > 0 AND sum(n_later) > 0
