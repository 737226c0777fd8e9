WITH cases AS (
    SELECT category, closed, coalesce(closed, max(greatest(opened, closed)) OVER ())::DATE - opened::DATE AS duration
    FROM case_archive WHERE opened IS NOT NULL AND (closed IS NULL OR closed >= opened)
), steps AS (
    SELECT category, duration, count(*) AS n_rows,
           1 - count(closed) / sum(count(*)) OVER (PARTITION BY category ORDER BY duration DESC) AS stays_open
    FROM cases GROUP BY category, duration
)
SELECT category, after_days, coalesce(sum(n_rows) FILTER (duration >= after_days), 0)::BIGINT AS at_risk,
       coalesce(product(stays_open) FILTER (duration <= after_days), 1) AS open_share
FROM (SELECT *, unnest([0, 1, 7, 30, 90, 365]) AS after_days FROM steps)
GROUP BY category, after_days
