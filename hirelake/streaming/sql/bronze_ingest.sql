-- uses: landed_records
SELECT r ->> 'id' AS id, r ->> 'title' AS title, r ->> 'company' AS company, r ->> 'description' AS description,
    r ->> 'url' AS url, r ->> 'source' AS source, r ->> 'date' AS date, r ->> 'location' AS location,
    r ->> 'level' AS level, r ->> 'portal_job_id' AS portal_job_id, source_platform, source_file, file_modification_time
FROM (SELECT *, unnest(records) AS r FROM landed_records WHERE source_platform = 'portal')
