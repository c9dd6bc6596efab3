-- uses: bronze_ingest
SELECT source_file, CASE
        WHEN portal_job_id IS NULL THEN 'missing_key'
        WHEN title IS NULL THEN 'missing_title'
        WHEN company IS NULL THEN 'missing_employer'
        WHEN lower(date) IN (lower(strftime(day, '%-d %B %Y')), lower(strftime(day, '%d %B %Y'))) THEN 'accepted'
        ELSE 'bad_date'
    END AS outcome, count(*) AS record_count
FROM (SELECT *, try_strptime(date, '%d %B %Y') AS day FROM bronze_ingest) GROUP BY ALL
UNION ALL SELECT source_file, 'broken_file', 1 FROM landed_records WHERE source_platform = 'portal' AND records IS NULL
