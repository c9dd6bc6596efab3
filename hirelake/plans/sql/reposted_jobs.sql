-- uses: main_postings
SELECT p.external_job_id, p.employer, p.title, p.posted_date, e.external_job_id AS previous_job_id,
    (p.posted_date - e.posted_date)::INT AS days_between
FROM main_postings p JOIN main_postings e USING (folded_title, folded_employer, folded_location)
WHERE days_between BETWEEN 14 AND 120
QUALIFY row_number() OVER (PARTITION BY p.external_job_id ORDER BY e.posted_date DESC, e.external_job_id) = 1
