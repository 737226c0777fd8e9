-- The usable feature rows with their year, split and label.
SELECT *, trunc(features[8]) AS opened_year, ln(1 + least(resolution_hours, 8760)) AS label,
       CASE WHEN features[8] < 2022 THEN 'train' WHEN features[8] < 2023 THEN 'validation' ELSE 'test' END AS split_name
FROM feature_rows
WHERE len(features) = 14 AND len(list_filter(features, lambda x: isfinite(x))) = 14
  AND isfinite(resolution_hours) AND resolution_hours > 0
