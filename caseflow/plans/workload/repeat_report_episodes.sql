WITH reports AS (
    SELECT *, opened > lag(opened) OVER (PARTITION BY address, category ORDER BY opened) + INTERVAL 168 HOUR AS is_new
    FROM case_archive
    WHERE case_id IS NOT NULL AND opened IS NOT NULL AND category IS NOT NULL
      AND address NOT IN ('', 'No address given')
)
SELECT address, category, min(opened) AS first_opened, max(opened) AS last_opened,
       count(DISTINCT case_id) AS n_cases, max(closed) AS last_closed
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY address, category ORDER BY opened) AS episode FROM reports)
GROUP BY address, category, episode
HAVING n_cases >= 2
