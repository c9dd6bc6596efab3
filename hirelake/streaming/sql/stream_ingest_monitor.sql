-- uses: canonical_captures
SELECT source_platform, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS capture_count,
    count(*) - count(external_job_id) AS null_key_count, count(*) - count(description) AS null_description_count,
    max(_ingested_at) AS latest_upload
FROM (
    SELECT *, to_timestamp((floor(epoch(_ingested_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM canonical_captures
)
GROUP BY source_platform, window_start
