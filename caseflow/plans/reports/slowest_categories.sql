WITH report AS (
    SELECT neighborhood, category, round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close,
           count(case_id) AS total_cases
    FROM {{timed_archive}} WHERE days IS NOT NULL
    GROUP BY GROUPING SETS ((neighborhood, category), (category))
    HAVING neighborhood IS NOT NULL OR grouping(neighborhood) = 1
)
SELECT neighborhood,
       row_number() OVER (PARTITION BY neighborhood
                          ORDER BY avg_days_to_close DESC, category NULLS LAST)::INT AS sort_order,
       category, avg_days_to_close, total_cases
FROM report QUALIFY sort_order <= 10
