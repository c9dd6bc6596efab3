-- uses: clean_postings, posting_lifetimes
WITH postings AS (
    SELECT job_category, (least(last_seen, DATE '2026-07-31') - first_seen + 1)::INT AS days_listed,
        last_seen < '2026-08-01' AS is_closed
    FROM clean_postings JOIN posting_lifetimes USING (external_job_id) WHERE first_seen < '2026-08-01'
), steps AS (
    SELECT s.job_category, s.days_listed, count(*) AS listed_count,
        count(*) FILTER (is_closed AND p.days_listed = s.days_listed) AS closed_count
    FROM (SELECT DISTINCT job_category, days_listed FROM postings) s
    JOIN postings p ON p.job_category = s.job_category AND p.days_listed >= s.days_listed GROUP BY 1, 2
)
SELECT *, product(1 - closed_count / listed_count) OVER (PARTITION BY job_category ORDER BY days_listed) AS surviving_share
FROM steps
