SELECT address, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM case_archive WHERE address IS NOT NULL GROUP BY address
QUALIFY 1000 * estimated_rows >= total_rows
