-- uses: salary_normalization, main_postings
SELECT job_category, seniority, count(*) AS posting_count, avg(pay) AS mean_dkk, quantile_cont(pay, 0.25) AS p25_dkk,
    quantile_cont(pay, 0.5) AS median_dkk, quantile_cont(pay, 0.75) AS p75_dkk
FROM main_postings JOIN (SELECT *, (low_dkk + high_dkk) / 2 AS pay FROM salary_normalization) USING (external_job_id)
WHERE pay BETWEEN 200000 AND 3000000 GROUP BY ALL
