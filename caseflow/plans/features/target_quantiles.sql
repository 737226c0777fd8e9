SELECT pct, found[place] AS quantile_hours, found[place] / 24 AS quantile_days
FROM (SELECT unnest([10, 25, 50, 75, 90, 95, 99]) AS pct, unnest(range(1, 8)) AS place, found
      FROM (SELECT quantile_cont(resolution_hours, [0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS found
            FROM feature_rows WHERE isfinite(resolution_hours)))
