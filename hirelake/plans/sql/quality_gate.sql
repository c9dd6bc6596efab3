-- uses: evaluation_feed, salary_postings, posting_technologies, employer_trends
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('clean_postings', 'external_job_id', 'not_null', (SELECT count(*) - count(external_job_id) FROM clean_postings)),
    ('clean_postings', 'job_category', 'accepted_values', (
        SELECT count(DISTINCT job_category) FROM clean_postings WHERE job_category NOT IN
            ('data_analyst', 'data_engineer', 'data_scientist', 'business_intelligence', 'ai_engineer', 'other'))),
    ('clean_postings', 'language_guess', 'accepted_values', (
        SELECT count(DISTINCT language_guess) FROM clean_postings WHERE language_guess NOT IN ('danish', 'english'))),
    ('evaluation_feed', 'external_job_id', 'not_null', (SELECT count(*) - count(external_job_id) FROM evaluation_feed)),
    ('evaluation_feed', 'job_category', 'not_null', (SELECT count(*) - count(job_category) FROM evaluation_feed)),
    ('evaluation_feed', 'language_guess', 'not_null', (SELECT count(*) - count(language_guess) FROM evaluation_feed)),
    ('evaluation_feed', 'external_job_id', 'unique', (
        SELECT count(*) FROM (SELECT 1 FROM evaluation_feed GROUP BY external_job_id HAVING count(external_job_id) > 1))),
    ('salary_postings', 'salary_range_raw', 'not_null', (SELECT count(*) - count(salary_range_raw) FROM salary_postings)),
    ('posting_technologies', 'external_job_id', 'not_null', (
        SELECT count(*) - count(external_job_id) FROM posting_technologies)),
    ('posting_technologies', 'mentioned_technologies', 'not_null', (
        SELECT count(*) - count(mentioned_technologies) FROM posting_technologies)),
    ('posting_technologies', 'external_job_id', 'unique', (
        SELECT count(*)
        FROM (SELECT 1 FROM posting_technologies GROUP BY external_job_id HAVING count(external_job_id) > 1))),
    ('employer_trends', 'employer', 'not_null', (SELECT count(*) - count(employer) FROM employer_trends)),
    ('employer_trends', 'posted_month', 'not_null', (SELECT count(*) - count(posted_month) FROM employer_trends)),
    ('employer_trends', 'posting_count', 'not_null', (SELECT count(*) - count(posting_count) FROM employer_trends)),
    ('technology_terms', 'canonical_term', 'not_null', (SELECT count(*) - count(canonical_term) FROM technology_terms)),
    ('technology_terms', 'match_pattern', 'not_null', (SELECT count(*) - count(match_pattern) FROM technology_terms)),
    ('technology_terms', 'canonical_term', 'unique', (
        SELECT count(*) FROM (SELECT 1 FROM technology_terms GROUP BY canonical_term HAVING count(canonical_term) > 1)))
) AS tests (relation, column_name, check_name, failures)
