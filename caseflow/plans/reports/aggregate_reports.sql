WITH cases AS (
    SELECT *, closed::DATE - opened::DATE AS days FROM {{typed_store}} WHERE neighborhood IS NOT NULL
), neighborhoods AS (
    SELECT neighborhood, count(case_id) AS total_cases, round(10 * sum(days) / count(days)) / 10 AS average,
           first((latitude, longitude) ORDER BY case_id NULLS LAST, record_id)
               FILTER (NOT isnan(latitude) AND NOT isnan(longitude)) AS position
    FROM cases GROUP BY neighborhood
)
SELECT 'cases_by_neighborhood' AS report, neighborhood AS label, total_cases, average,
       position[1] AS latitude, position[2] AS longitude
FROM neighborhoods
UNION ALL
SELECT 'resolution_by_neighborhood', neighborhood, total_cases, average, NULL, NULL FROM neighborhoods
UNION ALL
SELECT 'resolution_by_category', category, count(case_id), round(10 * sum(days) / count(days)) / 10, NULL, NULL
FROM cases WHERE days IS NOT NULL GROUP BY category
UNION ALL
SELECT 'monthly_counts', month(opened)::VARCHAR, count(case_id),
       round(10 * count(case_id) / count(DISTINCT year(opened))) / 10, NULL, NULL
FROM cases WHERE opened IS NOT NULL GROUP BY month(opened)
