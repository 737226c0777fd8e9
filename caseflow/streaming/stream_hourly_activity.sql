SELECT category, hour_start, count(*) AS deliveries, count(DISTINCT case_id) AS cases_touched,
       count(DISTINCT case_id) FILTER (date_trunc('hour', opened) = hour_start) AS cases_opened,
       count(DISTINCT case_id) FILTER (date_trunc('hour', closed) = hour_start) AS cases_closed
FROM (SELECT *, date_trunc('hour', updated) AS hour_start FROM case_updates)
WHERE case_id IS NOT NULL AND updated IS NOT NULL GROUP BY category, hour_start
