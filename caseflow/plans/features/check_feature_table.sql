WITH checked AS (
    SELECT *, len(list_filter(features, lambda x: isfinite(x))) AS finite,
           count(case_id) OVER (PARTITION BY case_id) AS copies
    FROM feature_rows
), counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (features IS NULL) AS null_features,
           count(*) FILTER (len(features) <> 14) AS wrong_length,
           count(*) FILTER (finite < len(features)) AS not_finite,
           count(*) FILTER (len(features) = 14 AND finite = 14
                            AND (features[5] NOT BETWEEN 0 AND 23 OR features[6] NOT BETWEEN 1 AND 7
                                 OR features[7] NOT BETWEEN 1 AND 12)) AS bad_calendar,
           count(*) FILTER ((isfinite(resolution_hours) AND resolution_hours > 0) IS NOT TRUE) AS bad_target,
           count(*) FILTER (case_id IS NULL) AS null_id,
           count(*) FILTER (copies > 1) AS repeated_id
    FROM checked
)
SELECT check_name, failing_rows, total_rows
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
