-- uses: main_captures, clean_postings
WITH earlier AS (
    SELECT * FROM main_captures WHERE external_job_id IS NOT NULL AND _ingested_at < '2026-07-15 10:00:00+00'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY external_job_id) AND is_kept
), entered AS (
    SELECT *, (SELECT max(scraped_date) FROM earlier) AS poll_cursor
    FROM clean_postings ANTI JOIN earlier USING (external_job_id)
)
SELECT external_job_id, title, scraped_date, _ingested_at,
    CASE WHEN scraped_date IS NULL THEN 'undated' WHEN scraped_date = poll_cursor THEN 'same_day' ELSE 'backfill' END AS reason
FROM entered WHERE poll_cursor IS NOT NULL AND (scraped_date > poll_cursor) IS NOT TRUE
