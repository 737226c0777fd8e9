WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 1000)::INT AS cell_y, floor(longitude * 1000)::INT AS cell_x, count(*) AS n_rows
    FROM {{located_archive}} GROUP BY cell_y, cell_x
    QUALIFY n_rows * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, origin
    FROM (SELECT *, unnest(range(9)) AS step FROM reached) AS near
    JOIN dense ON dense.cell_y = near.cell_y + step // 3 - 1 AND dense.cell_x = near.cell_x + step % 3 - 1
    WHERE origin < [dense.cell_y, dense.cell_x]
)
SELECT cell_y, cell_x, n_rows, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(n_rows) OVER (PARTITION BY region)::BIGINT AS region_rows
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS region FROM reached GROUP BY ALL) USING (cell_y, cell_x)
