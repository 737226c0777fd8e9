SELECT lag_days, count(*) AS versions, sum(n_rows)::BIGINT AS deliveries,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS caught_share
FROM (SELECT (min(pull_date) - updated::DATE)::INT AS lag_days, count(*) AS n_rows
      FROM case_updates WHERE case_id IS NOT NULL AND updated IS NOT NULL GROUP BY case_id, updated)
GROUP BY lag_days
