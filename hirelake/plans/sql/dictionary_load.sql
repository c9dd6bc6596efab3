WITH fields AS (
    SELECT line_no, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN flatten([
            regexp_extract_all(line_text, '^("(?:[^"]|"")*"|[^",][^,]*|),("(?:[^"]|"")*"|[^",][^,]*|)$', number)
            FOR number IN [1, 2]
        ])
    ] AS fields
    FROM dictionary_lines WHERE line_text <> 'canonical_term,match_pattern' AND trim(line_text, ' ') <> ''
)
SELECT line_no, fields[1] AS canonical_term, fields[2] AS match_pattern,
    CASE
        WHEN len(fields) <> 2 THEN 'malformed'
        WHEN canonical_term IS NULL THEN 'missing_term'
        WHEN match_pattern IS NULL THEN 'missing_pattern'
        WHEN count(*) OVER (PARTITION BY fields[1]) > 1 THEN 'duplicate_term'
        WHEN try(regexp_matches('', match_pattern)) IS NULL THEN 'invalid_pattern'
        ELSE 'ok'
    END AS status
FROM fields
