SELECT source_platform, checked_at, latest_upload,
    floor((epoch_us(checked_at) - epoch_us(latest_upload)) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 50 * 3600 THEN 'error'
        WHEN age_seconds > 26 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT *, unnest(['2026-08-31 03:00:00+00', '2026-09-01 03:00:00+00', '2026-09-02 03:00:00+00']::TIMESTAMPTZ[])
        AS checked_at
    FROM (
        SELECT 'portal' AS source_platform, max(file_modification_time) AS latest_upload FROM portal_captures
        UNION ALL SELECT 'network', max(file_modification_time) FROM network_captures
    )
)
