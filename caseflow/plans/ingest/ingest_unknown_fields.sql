WITH winners AS (
    SELECT case_id, line_id FROM {{checked_feed}} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY pull_date DESC, updated DESC, line_id DESC) = 1
)
SELECT case_id, field_name, line_id,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
            ELSE 'number' END AS value_type,
       CASE WHEN value_type = 'string' THEN value ->> '$' END AS value_text,
       value::VARCHAR AS value_json
FROM winners JOIN {{unknown_values}} USING (line_id)
