SELECT responsible_agency, count(*) AS open_cases,
       count(*) FILTER (age <= 7) AS within_week,
       count(*) FILTER (age BETWEEN 8 AND 30) AS within_month,
       count(*) FILTER (age BETWEEN 31 AND 365) AS within_year,
       count(*) FILTER (age > 365) AS older,
       median(age)::DOUBLE AS median_days, max(age)::INT AS oldest_days
FROM (SELECT *, DATE '2026-01-01' - opened::DATE AS age FROM case_archive)
WHERE opened < TIMESTAMP '2026-01-01' AND (closed IS NULL OR closed >= TIMESTAMP '2026-01-01')
GROUP BY responsible_agency
