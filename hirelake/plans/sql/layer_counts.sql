-- uses: salary_postings, posting_technologies, employer_trends
SELECT count(*) AS raw_rows, count(DISTINCT source_file) AS file_count, count(DISTINCT title) AS title_count,
    count(portal_job_id) AS keyed_rows, count(DISTINCT portal_job_id) AS posting_count,
    (SELECT count(*) FROM clean_postings) AS kept_rows, (SELECT count(*) FROM salary_postings) AS salary_rows,
    (SELECT count(*) FROM posting_technologies) AS tagged_rows,
    (SELECT coalesce(sum(posting_count), 0)::BIGINT FROM employer_trends) AS dated_rows
FROM portal_captures
