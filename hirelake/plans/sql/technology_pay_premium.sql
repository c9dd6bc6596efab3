-- uses: salary_normalization, term_mentions
WITH paid AS (
    SELECT external_job_id, pay, pay / avg(pay) OVER (PARTITION BY job_category, seniority) - 1 AS excess
    FROM main_postings JOIN (SELECT *, (low_dkk + high_dkk) / 2 AS pay FROM salary_normalization) USING (external_job_id)
    WHERE pay BETWEEN 200000 AND 3000000
)
SELECT canonical_term, count(*) AS posting_count, avg(pay) AS mean_dkk, avg(excess) AS premium,
    stddev_samp(excess) / sqrt(count(*)) AS standard_error
FROM paid JOIN term_mentions USING (external_job_id) GROUP BY ALL
