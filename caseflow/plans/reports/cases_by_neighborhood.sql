WITH report AS (
    SELECT neighborhood, count(case_id) AS total_cases, round(10 * sum(days) / count(days)) / 10 AS avg_days_to_close,
           first((latitude, longitude) ORDER BY case_id NULLS LAST, record_id)
               FILTER (NOT isnan(latitude) AND NOT isnan(longitude)) AS position
    FROM {{timed_archive}} WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT * EXCLUDE (position), position[1] AS latitude, position[2] AS longitude,
       row_number() OVER (ORDER BY total_cases DESC, neighborhood)::INT AS sort_order
FROM report
