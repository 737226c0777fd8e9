WITH months AS (
    SELECT category, date_trunc('month', opened)::DATE AS month_start, count(*) AS total_cases
    FROM case_archive WHERE opened IS NOT NULL AND case_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT own.*,
           sum(other.total_cases) FILTER (other.month_start = own.month_start - INTERVAL 12 MONTH) AS year_before,
           sum(other.total_cases) FILTER (other.month_start > own.month_start - INTERVAL 12 MONTH) AS last_year
    FROM months AS own
    JOIN months AS other ON other.category IS NOT DISTINCT FROM own.category AND other.month_start <= own.month_start
    GROUP BY ALL
)
SELECT category, month_start, total_cases, coalesce(year_before, 0)::BIGINT AS prior_year_cases,
       total_cases / year_before AS year_ratio, last_year::BIGINT AS trailing_year_cases,
       total_cases / sum(total_cases) OVER (PARTITION BY month_start) AS month_share
FROM compared
