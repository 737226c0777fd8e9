SELECT *, row_number() OVER (ORDER BY avg_days_to_close DESC, category NULLS LAST)::INT AS sort_order
FROM (SELECT category, round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close, count(case_id) AS total_cases
      FROM {{timed_archive}} WHERE days IS NOT NULL GROUP BY category)
