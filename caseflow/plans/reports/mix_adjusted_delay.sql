SELECT neighborhood, count(*) AS n_rows, avg(days) AS avg_days, avg(expected) AS expected_days,
       avg(days) / nullif(avg(expected), 0) AS delay_ratio
FROM (SELECT *, avg(days) OVER (PARTITION BY category, year(opened)) AS expected
      FROM {{timed_archive}} WHERE closed >= opened)
WHERE neighborhood IS NOT NULL GROUP BY neighborhood
