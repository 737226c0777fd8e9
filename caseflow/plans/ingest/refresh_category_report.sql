SELECT pull_date, category, round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close,
       count(case_id) AS total_cases
FROM (SELECT *, closed::DATE - opened::DATE AS days FROM {{archive_after_pulls}})
WHERE days IS NOT NULL GROUP BY pull_date, category
