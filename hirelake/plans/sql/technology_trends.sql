-- uses: term_mentions
WITH months AS (
    SELECT t.canonical_term, date_trunc('month', posted_date)::DATE AS month_start, count(m.external_job_id) AS n,
        count(*) AS total
    FROM main_postings p JOIN technology_terms t ON posted_date IS NOT NULL
    LEFT JOIN term_mentions m USING (external_job_id, canonical_term) GROUP BY ALL
)
SELECT m.canonical_term, m.month_start, m.n AS posting_count, m.n / m.total AS posting_share,
    max(e.n / e.total) FILTER (date_diff('month', e.month_start, m.month_start) = 1) AS previous_share,
    sum(e.n) / sum(e.total) AS trailing_share
FROM months m JOIN months e
    ON m.canonical_term = e.canonical_term AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY ALL
