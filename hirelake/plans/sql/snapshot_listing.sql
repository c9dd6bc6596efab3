SELECT split(path, '/')[3] AS source_platform, split(path, '/')[4] AS file_name,
    try_cast(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE) AS snapshot_date,
    bool_or(seen = 'staged') AS is_staged, min(seen) AS stage, count(*) FILTER (seen = 'ingested') AS capture_count
FROM (
    SELECT staged_path AS path, 'staged' AS seen FROM staged_files
    UNION ALL SELECT source_file, 'landed' FROM landing_files
    UNION ALL SELECT source_file, 'ingested' FROM portal_captures
    UNION ALL SELECT source_file, 'ingested' FROM network_captures
)
WHERE regexp_full_match(path, '/[a-z]+/[^/]+/[^/]*\.json') AND split(path, '/')[2] = if(seen = 'staged', 'staging', 'landing')
GROUP BY 1, 2
