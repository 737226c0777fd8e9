SELECT *, (SELECT max(updated)::DATE - 1 FROM case_archive) AS cutoff
FROM case_archive WHERE updated >= cutoff
