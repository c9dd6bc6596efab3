-- uses: salary_postings
SELECT grouping(job_category, origin_site, language_guess, month_start)::INT AS rolled_up,
    job_category, origin_site, language_guess, month_start, count(*) AS posting_count,
    count(DISTINCT employer) AS employer_count, count(*) FILTER (discloses) AS salary_count,
    salary_count / posting_count AS salary_share
FROM (
    SELECT *, date_trunc('month', posted_date)::DATE AS month_start,
        external_job_id IN (SELECT external_job_id FROM salary_postings) AS discloses
    FROM clean_postings
)
GROUP BY CUBE (job_category, origin_site, language_guess, month_start) HAVING count(*) > 0
