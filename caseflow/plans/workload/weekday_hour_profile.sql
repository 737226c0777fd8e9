SELECT source, day_of_week, hour_of_day, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share,
       median(hours) FILTER (hours > 0) AS median_hours
FROM (SELECT coalesce(source, 'Unknown') AS source, (dayofweek(opened) + 1)::INT AS day_of_week,
             hour(opened)::INT AS hour_of_day, hours
      FROM {{timed_archive}} WHERE opened IS NOT NULL)
GROUP BY source, day_of_week, hour_of_day
