SELECT grouping(category, neighborhood, opened_year)::INT AS rolled_up, category, neighborhood, opened_year,
       count(case_id) AS total_cases, count(DISTINCT case_id) AS distinct_cases,
       count(*) - count(closed) AS open_cases, round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close
FROM (SELECT *, year(opened)::INT AS opened_year FROM {{timed_archive}})
GROUP BY CUBE (category, neighborhood, opened_year)
HAVING count(*) > 0
