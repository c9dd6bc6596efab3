-- uses: term_mentions
WITH postings AS (
    SELECT external_job_id, employer, posted_date >= '2026-06-01' AS is_recent
    FROM main_postings WHERE employer IS NOT NULL AND posted_date <= '2026-08-31'
), usage AS (
    SELECT canonical_term, employer, bool_or(NOT is_recent) AS earlier, bool_or(is_recent) AS recently
    FROM postings JOIN term_mentions USING (external_job_id) GROUP BY ALL
), counts AS (
    SELECT canonical_term, count(*) FILTER (earlier) AS earlier_employers, count(*) FILTER (recently) AS recent_employers,
        count(*) FILTER (NOT earlier AND employer IN (SELECT employer FROM postings WHERE NOT is_recent)) AS adopters
    FROM technology_terms LEFT JOIN usage USING (canonical_term) GROUP BY canonical_term
)
SELECT *, adopters / (earlier_employers + 1) AS adoption_rate,
    row_number() OVER (ORDER BY adoption_rate DESC, canonical_term)::INT AS position
FROM counts
