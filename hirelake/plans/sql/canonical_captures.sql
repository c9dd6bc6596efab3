-- Every capture of both feeds under the canonical columns.
SELECT external_job_id, source_platform, title, employer, description, url, location, seniority_raw, origin_site_raw,
    CASE WHEN regexp_full_match(
        lower(published),
        '\d{1,2} (january|february|march|april|may|june|july|august|september|october|november|december) \d{4}'
    ) AND published NOT LIKE '%0000' THEN try_strptime(published, '%d %B %Y')::DATE END AS posted_date,
    try_cast(regexp_extract(source_file, '\d{4}-\d{2}-\d{2}') AS DATE) AS scraped_date,
    source_file, file_modification_time AS _ingested_at
FROM (
    SELECT portal_job_id AS external_job_id, 'portal' AS source_platform, title, company AS employer, description,
        url, location, level AS seniority_raw, source AS origin_site_raw, date AS published,
        source_file, file_modification_time
    FROM portal_captures
    UNION ALL BY NAME
    SELECT job_id AS external_job_id, 'network' AS source_platform, split(card_text, chr(10))[1] AS title,
        split(card_text, chr(10))[2] AS employer, split(card_text, chr(10))[3] AS location, description,
        source_file, file_modification_time
    FROM network_captures
)
