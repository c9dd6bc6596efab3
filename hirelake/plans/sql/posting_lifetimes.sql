-- uses: main_captures
SELECT external_job_id, count(*) AS capture_count, count(DISTINCT source_file) AS snapshot_count,
    min(scraped_date) AS first_seen, max(scraped_date) AS last_seen, (last_seen - first_seen + 1)::INT AS days_listed,
    count(DISTINCT scraped_date)::INT AS days_seen, nullif(max(gap), 0)::INT AS longest_gap_days
FROM (
    SELECT *, scraped_date - lag(scraped_date) OVER (PARTITION BY external_job_id ORDER BY scraped_date) AS gap
    FROM main_captures WHERE external_job_id IS NOT NULL
)
GROUP BY external_job_id
