WITH tiles AS (
    SELECT zoom, floor(2 ^ zoom * (longitude + 180) / 360)::INT AS tile_x,
           floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
           category, count(*) AS cases, count(*) - count(closed) AS still_open
    FROM (SELECT *, unnest([13, 14, 15, 16, 17]) AS zoom FROM {{located_archive}})
    WHERE abs(latitude) <= 85 AND longitude < 180 GROUP BY ALL
)
SELECT zoom, tile_x, tile_y, sum(cases)::BIGINT AS n_rows, sum(still_open)::BIGINT AS open_cases,
       first(category ORDER BY cases DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM tiles GROUP BY ALL
