WITH days AS (
    SELECT neighborhood, opened::DATE AS case_date, count(*) AS n_rows
    FROM case_archive WHERE opened IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL
)
SELECT own.*, coalesce(sum(other.n_rows), 0) / 28 AS usual_rows
FROM days AS own
LEFT JOIN days AS other
       ON other.neighborhood = own.neighborhood AND other.case_date BETWEEN own.case_date - 28 AND own.case_date - 1
GROUP BY own.neighborhood, own.case_date, own.n_rows
HAVING own.n_rows >= 3 AND 28 * own.n_rows > 3 * coalesce(sum(other.n_rows), 0)
