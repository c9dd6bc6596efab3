-- uses: bronze_ingest
SELECT source_file, CASE WHEN file_modification_time < '2026-08-31 00:00:00+00' THEN 4
    WHEN file_modification_time < '2026-09-03 00:00:00+00' THEN 1 ELSE 3 END AS run_no, count(*) AS capture_count
FROM bronze_ingest GROUP BY ALL
