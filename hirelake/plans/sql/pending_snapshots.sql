-- uses: snapshot_listing
SELECT source_platform, file_name, size_bytes,
    row_number() OVER (PARTITION BY source_platform ORDER BY file_name) AS upload_order
FROM snapshot_listing JOIN staged_files ON staged_path = '/staging/' || source_platform || '/' || file_name
WHERE stage = 'staged'
