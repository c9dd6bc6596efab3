WITH staged AS (
    SELECT *, '/landing' || staged_path[9:] AS source_file, source_file IN (
        SELECT source_file FROM landing_files
        UNION SELECT source_file FROM portal_captures UNION SELECT source_file FROM network_captures
    ) AS has_landed
    FROM staged_contents WHERE regexp_full_match(staged_path, '/staging/[^/]+/[^/]*\.json')
), uploaded AS (
    SELECT staged_path, has_landed, if(has_landed, landing_files.content, staged.content) AS content
    FROM staged LEFT JOIN landing_files USING (source_file)
)
SELECT split(staged_path, '/')[3] AS source_platform, split(staged_path, '/')[4] AS file_name,
    if(has_landed, 'skipped', 'copied') AS outcome, strlen(content) AS landed_bytes, sha256(content) AS landed_sha256
FROM uploaded
