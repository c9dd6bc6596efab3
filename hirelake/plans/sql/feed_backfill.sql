-- uses: main_captures
WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-09-01', INTERVAL 1 MONTH))::DATE AS as_of
), feeds AS (
    SELECT * FROM cutoffs JOIN main_captures ON _ingested_at < timezone('UTC', as_of::TIMESTAMP)
    WHERE external_job_id IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY as_of, external_job_id) AND is_kept
), cells AS (
    SELECT as_of, unnest(['data_analyst', 'data_engineer', 'data_scientist', 'business_intelligence', 'ai_engineer', 'other'])
        AS job_category
    FROM cutoffs
)
SELECT as_of, job_category, count(external_job_id) AS posting_count,
    count(*) FILTER (language_guess = 'danish') AS danish_count
FROM cells LEFT JOIN feeds USING (as_of, job_category) GROUP BY ALL
