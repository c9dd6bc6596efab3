WITH feeds(platform, key, fields) AS (VALUES
    ('portal', 'portal_job_id',
        ['id', 'title', 'company', 'description', 'url', 'source', 'date', 'location', 'level', 'portal_job_id']),
    ('network', 'job_id', ['category', 'card_text', 'job_id', 'description'])
), files AS (
    SELECT staged_path, regexp_full_match(staged_path, '/staging/[^/]+/[^/]*\.json') AS is_snapshot,
        split(staged_path, '/')[3] AS platform, split(staged_path, '/')[4] AS file_name,
        if(starts_with(content, chr(65279)), content[2:], content) AS text,
        CASE WHEN NOT is_snapshot OR NOT json_valid(text) THEN NULL
            WHEN json_type(text) = 'ARRAY' THEN json_extract(text, '$[*]') END AS elements
    FROM staged_contents
), parsed AS (
    SELECT *, CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0 THEN elements END AS records,
        flatten([json_keys(record) FOR record IN records]) AS seen
    FROM files LEFT JOIN feeds USING (platform)
)
SELECT staged_path, if(is_snapshot, [name FOR name IN [
    if(key IS NULL, 'unknown_source', NULL),
    if(try_cast(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE) IS NULL, 'undated', NULL),
    if(records IS NULL, 'not_array', NULL),
    if(NOT list_has_all(fields, seen), 'extra_field', NULL),
    if(len(records) > 0 AND NOT list_has_all(seen, fields), 'absent_field', NULL),
    if(key IS NOT NULL AND len([record FOR record IN records IF (record ->> key) IS NULL]) > 0, 'missing_key', NULL)
] IF name IS NOT NULL], ['bad_path']) AS violations, len(records) AS record_count
FROM parsed
