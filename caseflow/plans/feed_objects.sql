-- Every feed line, with its payload as JSON if that is one object. DuckDB alone would let a trailing
-- comma, NaN and Infinity pass, so those are looked for outside of strings.
SELECT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN payload::JSON END AS doc
FROM case_feed
