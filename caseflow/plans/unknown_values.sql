-- Per feed line, the values other than null that it has under unknown keys.
SELECT line_id, key AS field_name, value
FROM (SELECT line_id, doc, {{known_keys}} AS known FROM {{feed_objects}}), json_each(doc)
WHERE NOT list_contains(known, key)
QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1 AND type <> 'NULL'
