-- uses: landed_records
SELECT r ->> 'category' AS category, r ->> 'card_text' AS card_text, r ->> 'job_id' AS job_id,
    r ->> 'description' AS description, source_platform, source_file, file_modification_time
FROM (SELECT *, unnest(records) AS r FROM landed_records WHERE source_platform = 'network')
