-- uses: clean_postings, posting_lifetimes
WITH postings AS (
    SELECT job_category, first_seen, last_seen
    FROM clean_postings JOIN posting_lifetimes USING (external_job_id) WHERE first_seen IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(first_seen), max(last_seen), INTERVAL 1 DAY))::DATE AS calendar_day FROM postings
)
SELECT calendar_day, job_category, count(*) FILTER (calendar_day BETWEEN first_seen AND last_seen) AS open_count,
    count(*) FILTER (calendar_day = first_seen) AS opened_count, count(*) FILTER (calendar_day = last_seen) AS closed_count
FROM days JOIN postings ON true GROUP BY ALL
