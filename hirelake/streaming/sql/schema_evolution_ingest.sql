-- uses: landed_fields, bronze_ingest
SELECT field_name,
    field_name IN ('id', 'title', 'company', 'description', 'url', 'source', 'date', 'location', 'level', 'portal_job_id')
        AS is_documented,
    if(min(file_modification_time) < '2026-09-03 00:00:00+00', 1, 2) AS first_run, count(json_type) AS filled_rows,
    (SELECT count(*) FROM bronze_ingest) - count(json_type) AS null_rows
FROM landed_fields WHERE source_platform = 'portal' GROUP BY field_name
