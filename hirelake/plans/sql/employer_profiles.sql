-- uses: salary_postings, term_mentions
WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY employer, job_category) AS in_category,
        external_job_id IN (SELECT external_job_id FROM salary_postings) AS discloses
    FROM clean_postings WHERE employer IS NOT NULL
), tools AS (
    SELECT employer, list(canonical_term ORDER BY n DESC, canonical_term)[:5] AS terms
    FROM (SELECT employer, canonical_term, count(*) AS n FROM postings JOIN term_mentions USING (external_job_id) GROUP BY ALL)
    GROUP BY employer
)
SELECT employer, count(*) AS posting_count, min(posted_date) AS first_posted, max(posted_date) AS last_posted,
    count(DISTINCT origin_site) AS site_count, first(job_category ORDER BY in_category DESC, job_category) AS main_category,
    avg((language_guess = 'danish')::INT) AS danish_share, avg(discloses::INT) AS salary_share,
    coalesce(any_value(terms), []) AS top_technologies
FROM postings LEFT JOIN tools USING (employer) GROUP BY employer
