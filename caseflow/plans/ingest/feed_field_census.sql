WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY pull_date) AS pull_lines FROM {{feed_objects}} WHERE doc IS NOT NULL
), entries AS (
    SELECT line_id, pull_date, pull_lines, entry.key AS feed_key, arg_min(entry.type, entry.id) AS kind
    FROM objects, json_each(doc) AS entry GROUP BY ALL
)
SELECT pull_date, feed_key, count(*) AS lines_with_key, count(*) FILTER (kind = 'NULL') AS null_values,
       count(*) / pull_lines AS share, list_contains({{known_keys}}, feed_key) AS is_known,
       min(pull_date) OVER (PARTITION BY feed_key) AS first_pull
FROM entries GROUP BY pull_date, feed_key, pull_lines
