-- The records of each landed file, or null for a broken file.
SELECT * EXCLUDE (elements), CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
    THEN elements END AS records
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN []
        WHEN NOT json_valid(content) THEN NULL
        WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
        ELSE [content::JSON]
    END AS elements
    FROM (SELECT * REPLACE (if(starts_with(content, chr(65279)), content[2:], content) AS content) FROM landing_files)
)
