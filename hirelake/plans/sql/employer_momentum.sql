-- uses: clean_postings
WITH months AS (
    SELECT unnest(generate_series(DATE '2025-09-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS month_start
), counts AS (
    SELECT employer, month_start, count(*) FILTER (date_diff('month', posted_date, month_start) = 0) AS posting_count,
        posting_count - count(*) FILTER (date_diff('month', posted_date, month_start) = 1) AS monthly_change,
        count(*) AS trailing_count
    FROM months JOIN clean_postings ON date_diff('month', posted_date, month_start) BETWEEN 0 AND 2
    WHERE employer IS NOT NULL GROUP BY employer, month_start
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY posting_count DESC) AS month_rank FROM counts
