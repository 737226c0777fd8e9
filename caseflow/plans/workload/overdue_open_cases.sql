WITH newest AS (
    SELECT * FROM {{timed_archive}}
    QUALIFY case_id IS NULL OR row_number() OVER (PARTITION BY case_id ORDER BY updated DESC, record_id DESC) = 1
), usual AS (
    SELECT category AS of_category, round(quantile_cont(days::DOUBLE, 0.9), 2) AS usual_days
    FROM newest WHERE closed >= opened AND closed < TIMESTAMP '2026-01-01' GROUP BY category
)
SELECT record_id, case_id, responsible_agency, category, (DATE '2026-01-01' - opened::DATE)::INT AS waited_days,
       usual_days
FROM newest JOIN usual ON category IS NOT DISTINCT FROM of_category
WHERE opened < TIMESTAMP '2026-01-01' AND coalesce(closed >= TIMESTAMP '2026-01-01', true) AND waited_days > usual_days
