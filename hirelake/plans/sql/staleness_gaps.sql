-- uses: canonical_captures
SELECT *, (epoch_us(next_upload) - epoch_us(last_upload)) // 1000000 AS gap_seconds,
    last_upload + INTERVAL 26 HOUR AS warn_at,
    CASE WHEN next_upload > last_upload + INTERVAL 50 HOUR THEN last_upload + INTERVAL 50 HOUR END AS error_at,
    if(error_at IS NULL, 'warn', 'error') AS status
FROM (
    SELECT source_platform, lag(_ingested_at) OVER (PARTITION BY source_platform ORDER BY _ingested_at) AS last_upload,
        _ingested_at AS next_upload
    FROM canonical_captures
)
WHERE next_upload > last_upload + INTERVAL 26 HOUR
