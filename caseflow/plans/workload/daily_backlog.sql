WITH cases AS (
    SELECT * FROM case_archive WHERE opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
), events AS (
    SELECT category, opened::DATE AS case_date, 1 AS step FROM cases
    UNION ALL SELECT category, closed::DATE, -1 FROM cases WHERE closed IS NOT NULL
)
SELECT category, case_date, count(*) FILTER (step = 1) AS opened_cases, count(*) FILTER (step = -1) AS closed_cases,
       sum(sum(step)) OVER (PARTITION BY category ORDER BY case_date)::BIGINT AS backlog
FROM events GROUP BY category, case_date
