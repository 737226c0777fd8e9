SELECT neighborhood, count(case_id) AS total_cases, count(*) - count(closed) AS open_cases,
       round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close
FROM (SELECT *, closed::DATE - opened::DATE AS days FROM {{upserted_archive}})
WHERE neighborhood IS NOT NULL GROUP BY neighborhood
