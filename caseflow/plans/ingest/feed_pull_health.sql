SELECT pull_date,
       count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'stale') AS stale,
       count(*) FILTER (reason <> 'stale') AS unreadable,
       coalesce(pull_date - lag(pull_date) OVER in_time - 1, 0)::INT AS missed_pulls,
       greatest(pull_date - lag(pull_date) OVER in_time - 2, 0)::INT AS uncovered_days
FROM {{checked_feed}}
GROUP BY pull_date
WINDOW in_time AS (ORDER BY pull_date)
